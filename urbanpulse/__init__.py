"""urbanpulse: Spark jobs for urban sensor telemetry.

Five sensor feeds (vehicle, GPS, traffic camera, weather, emergency) are
decoded from a message broker, landed in a Parquet lake, cleaned into raw
tables and shaped into a star schema of six dimensions and four facts.
Live views read an expiring key-value state built from the same feeds.

Every operator is a function over DataFrames or Columns; the heavy lifting is
left to Catalyst (pushdown, pruning, partial aggregation, join selection).
"""

__version__ = "0.1.0"
