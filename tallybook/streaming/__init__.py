"""Incremental jobs: streaming queries and their micro-batch commit logic."""
