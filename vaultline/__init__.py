"""vaultline: a history-keeping sales warehouse built from Spark DataFrame operators.

Landing extracts are cleaned and hashed (staging), loaded into insert-only hubs
and links and change-tracked satellites (raw vault), kept as type-2 snapshots,
and turned into point-in-time tables, a bridge, dimensions and a daily sales
fact.  Metrics, anomaly detection and data-quality checks sit on top.
Everything is expressed with built-in Spark SQL expressions so Catalyst can
prune, push down and plan the work.
"""

__version__ = "0.1.0"
