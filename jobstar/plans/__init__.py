"""Whole jobs: the star build, role views, first and incremental loads, the daily run."""
