"""Pure-Python reference implementations that process one row or event at a time, without Spark.

A function that implements a query takes the tables as lists of dicts and returns the expected rows.
"""
