"""Reusable DataFrame operators: joins, numbering, ranking, windows, loading,
quality checks, layout and modelling."""
