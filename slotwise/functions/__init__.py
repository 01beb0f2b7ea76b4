"""Column-level helpers: time arithmetic, statistics and line parsing."""
