"""Spark-native analytics for crypto-asset market snapshots.

The package turns landed JSON price-feed responses into a validated current
state per asset and a price history, and computes rankings, movers,
volatility classes, sentiment, daily performance, weekly trends,
correlations, integrity checks and retention as ``DataFrame -> DataFrame``
functions built from Spark's own expressions.

Layout:

* ``sources``   -- landed-response scans and the Parquet table store.
* ``functions`` -- reusable column expressions (rounding, labels, formats).
* ``operators`` -- the data work: ingest, market, analysis, reports, trends,
  snapshots and maintenance.
* ``plans``     -- composite jobs that read and write the store.
* ``streaming`` -- the Structured Streaming collector.
"""

from marketlens.session import build_session, scratch_dir

__all__ = ["build_session", "scratch_dir"]
