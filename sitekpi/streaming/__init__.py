"""Incremental jobs: inputs read as streams, results kept current by key."""
