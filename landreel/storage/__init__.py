"""Outputs that are replaced atomically: versioned folders, tables and raster layers."""
