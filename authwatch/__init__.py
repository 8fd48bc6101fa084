"""authwatch: detection and monitoring of authentication and network events on Spark.

The package decodes JSON event payloads from a topic, flags bursts of failed
logins and traffic from blocklisted addresses in event-time windows, keeps
per-action counters, archives decoded events to Parquet for replay, and answers
the monitoring questions a security dashboard asks (totals, trends, top
offenders, recent alerts). Every operator is a DataFrame transform, so the same
rule runs on a live stream, on a replay of the archive, and in tests.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
