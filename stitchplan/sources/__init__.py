"""Read ERP tables from Parquet, a catalog or the ERP database, and take snapshots."""
