"""visitstar: a Spark-native star-schema pipeline for visitor-arrival analytics.

Raw arrival records, location and code tables, climate readings, city
demographics and airports are turned into one fact table and eight
dimensions, loaded with typed and repeatable refreshes, checked for quality
and analysed with DataFrame or SQL queries.

Sub-packages:

* ``functions``  -- column expressions (code text, port cleaning, SAS dates ...)
* ``operators``  -- reusable relational building blocks (lookups, filters,
  current-record reduction, distributed stable row ids, checked broadcasts)
* ``sources``    -- file, SAS transport and JDBC readers and writers
* ``plans``      -- table builders, loads, quality checks and analytic queries
* ``streaming``  -- Structured Streaming versions of the landing jobs
"""

__version__ = "0.1.0"
