"""Reports on songs, listeners and sessions."""
