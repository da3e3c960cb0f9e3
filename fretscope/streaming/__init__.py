"""Structured Streaming jobs. Each resumes from its checkpoint and commits every micro-batch exactly once."""
