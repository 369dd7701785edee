"""End-to-end jobs.  Each job is a function ``(spark, base_dir) -> DataFrame``
that reads the raw tables under ``base_dir`` and returns its result table;
most also have a reusable ``DataFrame -> DataFrame`` core.
"""
