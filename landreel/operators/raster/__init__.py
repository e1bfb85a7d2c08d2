"""Rasters represented as DataFrames of rectangular windows, and operations on them."""
