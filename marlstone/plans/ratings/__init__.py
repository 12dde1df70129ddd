"""Film ratings: summaries, recommendations and incremental updates."""
