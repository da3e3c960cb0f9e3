"""Pluggable models used by the scoring and training jobs."""
