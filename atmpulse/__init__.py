"""atmpulse: monitoring and forecasting of ATM transaction volumes on Spark.

The package rolls raw switch transactions up into half-hour buckets, keeps
snapshot and summary tables current, forecasts volumes per job definition and
publishes the forecasts, in batch or as a stream.

Subpackages:

* ``functions`` - column expressions (bucket floor, outcome class, value
  cleaning, JSON flattening).
* ``operators`` - DataFrame to DataFrame building blocks (first-copy dedup,
  rollup, chunks, settings maps, sinks).
* ``sources`` - table loading and SQL sources.
* ``plans`` - the batch jobs, one function per job.
* ``streaming`` - the continuously running versions of the jobs.
"""

__all__ = ["config"]
