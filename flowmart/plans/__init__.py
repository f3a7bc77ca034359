"""Reports and jobs.

``flow_reports`` and ``shop_reports`` hold the reports as functions of
DataFrames; ``flow_jobs``, ``shop_jobs``, ``stream_jobs`` and ``scripts`` wrap
them as jobs of ``(spark, tables_dir)``; ``classifier`` trains and scores the
attack model. Modules ending in ``_sql`` hold DuckDB statements that state
what the jobs return, used by the tests.
"""
