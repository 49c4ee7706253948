"""keyflow: keyed-record pipelines and access analytics on Spark DataFrames.

The package rebuilds, as Spark jobs, the work of a small fleet of keyed stream
applications and the access rules around them: topic records are tagged,
reduced, compacted and monitored; ACL declarations, role bindings and
directory groups are turned into grant tables and checked against request
logs.

Layout:

* ``sources``   -- reading and writing topics and the landed tables
* ``functions`` -- column expressions (codecs, time buckets, grant coverage)
* ``operators`` -- DataFrame -> DataFrame building blocks
* ``plans``     -- whole queries over a folder of tables, ``(spark, tables_dir)``
* ``streaming`` -- Structured Streaming jobs with checkpoints
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
