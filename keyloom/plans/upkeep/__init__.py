"""Maintenance jobs that rewrite a store: retention, compaction, migration, repair, rollback and erasure."""
