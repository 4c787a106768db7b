"""Jobs that update stored tables incrementally, without a full rebuild."""
