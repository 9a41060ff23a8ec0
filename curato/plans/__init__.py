"""Whole jobs over a folder of tables (``<folder>/<table>.parquet``).

Every function here takes the session and the folder holding the tables,
plus job parameters, and returns a DataFrame; the daily jobs also write
their outputs.
"""
