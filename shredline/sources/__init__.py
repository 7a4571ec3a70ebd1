"""Response sources: landing tables, files and live APIs."""
