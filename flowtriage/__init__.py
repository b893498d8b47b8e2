"""Explainable, auditable alert triage for labelled network flows, on Spark.

Sub-packages:

* ``sources``   -- table readers, CSV export parsing, stored forests, saved reports
* ``functions`` -- column expressions (labels, rounding, routing bands, hashing)
* ``operators`` -- DataFrame operators: cleaning, sampling, scoring, SHAP, metrics,
  routing, robustness, drift, numbering
* ``plans``     -- the jobs: one function per report or stage, ``(spark, base)``
* ``streaming`` -- Structured Streaming ingestion and routing
"""

__version__ = "0.1.0"
