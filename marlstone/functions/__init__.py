"""Column expressions: they take and return ``Column`` objects and never shuffle."""
