"""tidewater: table and file-stream jobs written as Spark DataFrame and Structured Streaming plans.

Subpackages:

* ``sources``   readers for Parquet tables, declared schemas, landed text files, and replay-safe writers
* ``functions`` column expressions for the ``key,CATEGORY,value`` line format and user-supplied Python functions
* ``operators`` reusable DataFrame operators: keyed aggregates, ordered sequences, records, nested data, ticks
* ``plans``     the named batch jobs over the project tables
* ``streaming`` file-stream jobs with checkpoints, micro-batch sinks and per-key state
"""

__version__ = "0.1.0"
