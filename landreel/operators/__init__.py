"""Transformations that take DataFrames, never file paths, and return DataFrames or fitted models."""
