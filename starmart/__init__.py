"""starmart: sales files to a checked star schema and revenue reports, on Spark.

Subpackages:

* ``functions``  column builders (text repair, parsing, pricing)
* ``operators``  DataFrame operators (cleaning, validation, dense keys, lookups, the model)
* ``sources``    landed CSV lines, CSV sinks, quarantine, the versioned table store
* ``plans``      the jobs: cleaning, full load, star build, reports, incremental loads
* ``streaming``  the incremental load as a Structured Streaming query
"""

__version__ = "0.1.0"
