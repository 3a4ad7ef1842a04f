"""bizlens: Spark jobs for shop sales, workforce pay and card-fraud analysis.

The package is split by role:

* ``sources``   -- table readers, declared schemas, CSV ingest and table sinks.
* ``functions`` -- column helpers shared by many jobs (exact rounding, top-k,
  long-form reshaping, distributed running totals, region and age rules).
* ``operators`` -- DataFrame-in, DataFrame-out analytics: sales, workforce,
  table checks, profiling, features, models and evaluation.
* ``plans``     -- runnable jobs that read tables from a folder, run operators
  and write results; each takes ``(spark, base_dir)``.
* ``streaming`` -- Structured Streaming jobs over arriving card transactions.
* ``cli``       -- command-line runner for the plan jobs (``python -m bizlens``).
"""

__version__ = "0.1.0"
