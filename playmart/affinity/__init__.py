"""Co-listening analysis on song, artist and listener graphs."""
