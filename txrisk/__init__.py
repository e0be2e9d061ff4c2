"""Fraud-risk scoring of payment transactions on Apache Spark.

The package cleans transaction history, derives model features, trains and
tunes gradient-boosted tree classifiers, evaluates them with exact and
bootstrapped ROC AUC, chooses decision thresholds against precision and loss
targets, and scores tables, request bodies and JSON message streams.

Layout:

* ``functions`` - column expressions (UTC time parts, portable pseudo-random
  numbers, JSON encoding and strict decoding, Student's t distribution).
* ``sources`` - reading and conforming stored tables, message topics and
  their offline file equivalents, sinks.
* ``operators`` - DataFrame-to-DataFrame building blocks (cleaning, ordered
  running totals and exact quantiles, metrics, sampling, features, models,
  run history, thresholds).
* ``plans`` - the jobs and reports, each a function of
  ``(spark, tables_dir)`` that reads the stored tables and returns a
  DataFrame.
* ``streaming`` - Structured Streaming scorers and landing jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
