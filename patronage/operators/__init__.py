"""Reusable DataFrame transformations. They take DataFrames rather than paths, so they work with any data source."""
