"""Incremental maintenance of warehouse tables."""
