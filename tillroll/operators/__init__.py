"""Reusable DataFrame operators shared by the domain plans."""
