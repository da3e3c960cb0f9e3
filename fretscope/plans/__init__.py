"""Idempotent end-to-end batch jobs that compose operators and commit their outputs."""
