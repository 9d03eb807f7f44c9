"""Jobs that write data: landing, the daily load, backfills, rebuilds and repairs."""
