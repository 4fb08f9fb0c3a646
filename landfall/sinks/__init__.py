"""Writers. Each runs one Spark write job."""
