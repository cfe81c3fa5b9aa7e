"""Column-level helpers: sentinel cleanup, exact rounding, calendar parts."""
