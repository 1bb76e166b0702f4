"""Data sources: the Kafka broker, the landing directory, CSV catalogs and Parquet archives."""
