"""Column-level helpers: clock parsing, labels and formats, reproducible draws."""
