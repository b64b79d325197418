"""Input sources: Parquet tables, file streams, Kafka and the schema registry."""
