"""Named queries over a dataset directory, each a function of ``(spark, data_dir)``.

They bind the operators and jobs to a dataset's tables and a reporting time. Each query that writes
output uses its own new directory under ``spark.checkpoint.dir``.

Where a result can be expressed in plain SQL, the ``*_SQL`` constant below the function is the
DuckDB reference query, as of the default reporting time. Reference queries favour readability
over scalability, and the tests validate each query against its reference.
"""
