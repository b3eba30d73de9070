"""Ingestion of raw XML dumps and page files into the nested page store, with page-level reconciliation."""
