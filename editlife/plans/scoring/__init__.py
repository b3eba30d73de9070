"""Compute revision lifetimes from nested pages and publish contributor scores."""
