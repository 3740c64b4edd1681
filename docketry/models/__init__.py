"""Statistical models of court activity, trained on aggregated counts and stored as tables."""
