"""Table sources and targets: Parquet folders, published layers, catalogs and databases."""
