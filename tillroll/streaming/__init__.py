"""Structured Streaming jobs that keep aggregates current as rows arrive, late ones included."""
