"""Streaming jobs that incrementally update tables from the revision feed and from incoming page files.

Revisions can arrive weeks late and be redelivered much later. Each must be counted exactly once, so no job uses a
watermark. Each job stores its output and checkpoint under one root folder and resumes from there.
"""
