"""Data quality checks, and audits of every row the pipeline flags or drops."""
