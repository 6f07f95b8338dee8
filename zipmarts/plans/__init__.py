"""Plans: the staged models, marts, analyses and ingest jobs built from the operators."""
