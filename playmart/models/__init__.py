"""Models trained on listening history and the catalog."""
