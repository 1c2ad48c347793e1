"""stratum: classification analytics as Spark DataFrame jobs.

The package turns the supervised-classification workflow (feature preparation,
profiling, exact stratified splits, minority oversampling, tensor preparation,
MLlib training, batch and streaming scoring, and evaluation) into composable
DataFrame operators that run unchanged from a laptop to a large cluster.

Sub-packages:

* ``functions``  column-level building blocks (keyed random draws, clamps,
  array/tensor expressions, two-level ranking helpers).
* ``sources``    table schemas, readers, ingest validation and writers.
* ``operators``  DataFrame-to-DataFrame operators (features, metrics,
  profiling, sampling, neighbours, tensors, training history, models).
* ``plans``      named jobs that read tables from a folder and run operators.
* ``streaming``  Structured Streaming jobs and the keyed upsert table.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
