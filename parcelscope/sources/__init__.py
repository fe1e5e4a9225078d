"""Reading raw exports and writing tables, extracts and snapshots."""
