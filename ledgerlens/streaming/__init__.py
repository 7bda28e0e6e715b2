"""Incremental jobs on Structured Streaming that keep reporting tables current as rows land."""
