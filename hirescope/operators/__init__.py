"""Reusable operators over DataFrames: quantiles, distributions, matching, duplicates, sampling."""
