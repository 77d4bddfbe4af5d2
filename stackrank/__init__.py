"""Cohort bidder ranking and strategy backtesting on Spark.

The package turns raw ad-auction logs (auctions, winning bids and page views)
into per-cohort bidder configurations and measures what those configurations
would have earned:

* ``sources``   -- declared schemas, windowed scans, size-checked lookups, sinks.
* ``functions`` -- column expressions: tag extraction, registered domains,
  UTC dates and calendar periods, rps statistics, classifiers.
* ``operators`` -- DataFrame-to-DataFrame building blocks: sessions and facts,
  the level hierarchy, ranking, consolidation, assignment, scoring,
  periodic baselines and diagnostics.
* ``plans``     -- parameter objects, the materialising ``Study`` pipeline and the
  named jobs and queries built on it.
* ``streaming`` -- Structured Streaming upkeep of the daily tables.
"""

__version__ = "0.1.0"
