"""Schema-enforced input readers, and storage for tables, CSV files and intermediate data."""
