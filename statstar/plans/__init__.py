"""Whole jobs and queries.  Each public job takes ``(spark, landing_dir, ...)``."""
