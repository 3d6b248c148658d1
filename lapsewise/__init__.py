"""Spark-native preparation and modelling of health-insurance churn data.

The package is organised by the kind of work each module does:

* ``functions`` - column expressions (parsing, flags, text normalisation, noise);
* ``operators`` - table-level operators (positions, alignment, profiling,
  cleaning, scaling, sampling, metrics, model fitting);
* ``sources`` - readers and writers (declared-schema tables, CSV, workbook cells);
* ``plans`` - the end-to-end jobs built from the operators;
* ``streaming`` - incremental ingest with Structured Streaming.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
