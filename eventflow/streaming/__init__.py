"""Structured Streaming queries: Bronze ingest and the two-branch Silver refine."""
