"""Transformations from DataFrames to DataFrames or models."""
