-- include: posting_quota
