"""Maintenance of the nested page store: audits, size estimates, compaction and updates."""
