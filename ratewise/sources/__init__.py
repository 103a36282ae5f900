"""Readers of landed data and the stored tables, and the table store."""
