"""Batch jobs. Each takes DataFrames, directories and tables as arguments and assumes no particular input layout."""
