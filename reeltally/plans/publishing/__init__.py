"""Scheduled jobs that run a full refresh of the warehouse."""
