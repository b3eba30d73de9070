"""Small dashboard tables, precomputed in Spark so that the dashboard never has to load all scores."""
