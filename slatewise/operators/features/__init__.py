"""Feature builders. Each adds columns to its input and skips features whose input columns are missing."""
