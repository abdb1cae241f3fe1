"""Query entry points: each takes a SparkSession and a folder of raw Parquet tables and returns a DataFrame.

Entry points that run a job or a stream use a temporary workspace, which lasts until the application
ends. To persist the outputs, use ``wardlens.jobs`` or the CLI with your own workspace.

Where a query can be expressed in plain SQL, ``sql/<name>.sql`` holds the equivalent, and the tests compare the two.
"""
