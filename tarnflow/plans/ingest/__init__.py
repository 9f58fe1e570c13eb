"""Source to bronze: syncs, repairs and audits."""
