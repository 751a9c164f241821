"""User-level jobs.  Each module pairs ``DataFrame -> DataFrame`` functions with ``*_job(spark, folder)``
entry points that read the named Parquet tables of a folder."""
