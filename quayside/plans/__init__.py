"""Whole runs of the jobs over an archive of deliveries.

Every plan is a function of a session and the archive's folder that returns a DataFrame. Where the
result can be stated in SQL, a DuckDB query over the archive's tables stands beside it.
"""
