"""feedlens: product analytics for a news-feed-and-messenger app on Apache Spark.

The package turns raw feed and message logs into daily and intraday metrics,
dimensional slices, retention cohorts, audience-loss breakdowns, experiment
statistics, campaign-effect estimates, forecasts and anomaly alerts. Every
operator is a plain ``DataFrame -> DataFrame`` function; nothing collects rows
to the driver, and every date, seed and threshold is an argument.

Sub-packages:

* ``sources``   -- schemas, readers, ingestion and idempotent sinks
* ``functions`` -- column expressions (UTC dates, buckets, ratios, hashes, p-values)
* ``operators`` -- metrics, activity, anomaly bands, experiments, retention,
                   campaigns and time-series models
* ``plans``     -- scheduled jobs (ETL, report, alert scan, experiment reports)
                   and the named queries over a folder of tables
* ``streaming`` -- Structured Streaming versions of the intraday and daily jobs
"""

__version__ = "0.1.0"
