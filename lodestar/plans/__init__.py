"""Queries over a folder of tables, and jobs that write their results as tables."""
