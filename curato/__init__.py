"""curato: daily curation of customer reviews on Spark.

Raw review deliveries (a bronze layer of date-partitioned Parquet) are
standardised, reconciled with the curated (silver) reviews published by
earlier runs while keeping a nested change history, checked for
duplicates, missing values and bad types, and written as valid and
quarantined partitions that can be rerun safely.  Every step is a
DataFrame operator built on Spark's public API, so Catalyst plans the
whole job and the work scales with the cluster.

Packages:

* ``curato.functions``  column expressions (text folding, lenient casts,
  dates, paths, key-value reports, JSON)
* ``curato.sources``    bronze and silver readers, partition writers and
  the run-log sink
* ``curato.operators``  standardisation, reconciliation, quality checks,
  reports and monitoring aggregates
* ``curato.plans``      whole jobs over a folder of tables
* ``curato.streaming``  the same curation driven by a stream of load days
"""

__version__ = "0.1.0"
