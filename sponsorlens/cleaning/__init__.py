"""Transform raw inputs into typed, enriched and deduplicated tables."""
