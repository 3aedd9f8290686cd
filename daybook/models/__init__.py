"""Models trained on curated events."""
