"""Readers for the raw tables, fixed business data, and answer sinks."""
