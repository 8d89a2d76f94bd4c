"""Transformations and model fitting that take DataFrames and return DataFrames or small models."""
