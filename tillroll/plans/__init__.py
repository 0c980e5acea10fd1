"""Data models: logical plans from source tables to staging views, marts and the monthly summary."""
