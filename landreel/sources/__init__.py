"""Readers and parsers that load input files into typed DataFrames."""
