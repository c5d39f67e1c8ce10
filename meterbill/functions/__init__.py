"""Column-level helpers: key folding, billing periods and text formatting."""
