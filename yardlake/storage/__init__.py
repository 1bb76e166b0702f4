"""Storage layer: Parquet tables, the warehouse directory and shared scratch space."""
