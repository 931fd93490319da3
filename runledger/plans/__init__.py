"""Load plans for snapshots, incremental syncs, backfills, fetching, archiving and export."""
