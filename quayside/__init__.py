"""Quayside ingests raw CSV and text files into queryable tables using Spark."""
