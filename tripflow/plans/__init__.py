"""Jobs that write tables: single-table builds, full builds and updates for late-arriving data."""
