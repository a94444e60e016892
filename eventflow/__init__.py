"""eventflow: abandoned-click detection, event-stream operators and text/sensor jobs on Spark.

Every public function takes and returns Spark DataFrames (or starts Structured Streaming
queries), so the work is planned by Catalyst and runs distributed.  Sub-packages:

- ``sources``    explicit-schema readers for landed topic messages, sensor and text lines
- ``functions``  column expressions: JSON body decoding, time parsing, tokenising, reading parsing
- ``operators``  reusable DataFrame operators: skew-safe as-of join, keyed prefix aggregates,
                 latest-per-key stores, routing
- ``plans``      the batch jobs (one function per query, taking ``(spark, tables_dir)``)
- ``streaming``  Structured Streaming jobs with checkpointed, restartable state
- ``sinks``      topic and table writers
"""

__version__ = "0.1.0"
