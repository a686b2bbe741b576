"""End-to-end jobs.

Every job is ``job(spark, tables, **parameters) -> DataFrame`` where
``tables`` is the folder holding the programme's Parquet tables
(``<tables>/<name>.parquet``).  Jobs are lazy: they build one plan and leave
execution (and writing) to the caller.
"""
