"""cropstar: crop-yield star-schema analytics on Apache Spark.

The package turns a wide table of crop observations into a star of
region, crop and soil dimensions around a fact table, loads text drops
into that star with strict type and key checks, answers the dashboard
questions (rankings, means, counts and filters by region, crop and soil),
applies and previews row changes, ingests a feed of JSON records in batch
or as a stream, and profiles columns, keys and relationships by measuring
the data.

Everything is written against the DataFrame API and Spark SQL so that
Catalyst plans the work and it scales with the cluster.

Layout:

* ``functions``  column expressions: name collation, strict number
  parsing, flag conversion, JSON record typing.
* ``sources``    readers and writers: Parquet tables, CSV, JSON lines,
  relational databases over JDBC.
* ``operators``  DataFrame-to-DataFrame building blocks: grouping by
  collated name, gapless ids, exact sampling, normalization, loads,
  changes, profiles, feed parsing.
* ``plans``      the named jobs, each a function of
  ``(spark, tables_dir)`` returning a DataFrame.
* ``streaming``  the Structured Streaming record feed and live aggregates.
"""

__version__ = "0.1.0"
