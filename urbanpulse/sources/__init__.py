"""Sources and sinks: table folders, the Parquet lake and broker topics."""
