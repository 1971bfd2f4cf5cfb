"""Per-row and per-table operators of the report, as DataFrame transforms."""
