"""Moderation analytics: agreement between scores and verdicts, rule violations and verdict effectiveness."""
