"""Analyses that transform movie DataFrames into result DataFrames, writing only to scratch storage."""
