"""Algorithms on undirected graphs represented as edge DataFrames."""
