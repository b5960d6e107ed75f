"""Structured Streaming jobs: continuous monthly ingestion, a continuously updated
daily revenue mart and watermarked hourly pickup counts."""
