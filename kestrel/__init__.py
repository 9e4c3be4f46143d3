"""kestrel: a shop's batch, stream, wide-column and text jobs as Spark DataFrame programs.

Subpackages:

* ``sources``   - readers and writers: numbered text lines, delimited and fixed-width
  records, JSON files, whole documents, file listings, compaction, sinks.
* ``functions`` - column expressions shared by the jobs: strict number parsing,
  access-log fields, dates and time zones, JSON fields, partition hashing.
* ``operators`` - reusable DataFrame operators: joins, rankings, aggregates,
  graph jobs, wide-column queries, text segmentation, classification.
* ``plans``     - the batch jobs themselves, each a function of
  ``(spark, tables_dir)`` returning a DataFrame, plus the job runner.
* ``streaming`` - Structured Streaming jobs over replayable sources.
"""

__version__ = "0.1.0"
