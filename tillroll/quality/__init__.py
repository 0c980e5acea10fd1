"""Data quality reports: profiling and validation of model inputs, and reconciliation of totals."""
