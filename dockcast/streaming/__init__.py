"""Structured Streaming versions of the jobs that need lower latency than the daily batch run."""
