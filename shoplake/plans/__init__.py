"""Complete jobs.  Each public job takes ``(spark, base_dir)``, reads the
raw tables under ``base_dir`` and returns its result DataFrame."""
