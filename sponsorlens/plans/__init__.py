"""Lazily evaluated DataFrames shared by all reports: cleaned tables, views and rollups."""
