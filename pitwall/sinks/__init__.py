"""Writers: Parquet folders, relational stores and warehouses, file-system helpers."""
