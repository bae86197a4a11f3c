"""Record linkage beyond exact matching: plays to catalog songs, and catalog rows to artists."""
