"""telemetra: a Spark-native product-telemetry pipeline.

Keyed JSON events from a message topic are parsed into a bronze table,
validated and deduplicated into silver, aggregated into per-minute gold
metrics, scored for anomalies with explainable z-scores and escalated into
alerts. Hourly rollups, range backfills, alert replay, data-quality reports
and freshness checks run as batch jobs over the same tables.

Every transformation is a plain ``DataFrame -> DataFrame`` function built
from Spark's own expressions, so the same code serves batch jobs and
Structured Streaming queries.
"""

__version__ = "0.1.0"
