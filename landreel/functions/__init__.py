"""Shared helpers for field parsing, numeric operations, holdout splits and map projections."""
