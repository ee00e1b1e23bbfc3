"""Column-level helpers and business rule tables."""
