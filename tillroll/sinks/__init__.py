"""Table writers: replace, keyed upsert, create-once, snapshots and exports."""
