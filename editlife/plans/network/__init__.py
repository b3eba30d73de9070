"""Graph analysis of contributors and revisions."""
