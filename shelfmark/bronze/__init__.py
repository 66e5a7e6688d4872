"""The bronze layer: landed files as Parquet tables, unchanged apart from lineage columns."""
