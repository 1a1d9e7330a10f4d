"""End-to-end jobs over a folder of input tables.

Each job takes a ``SparkSession`` and the folder holding the input tables and
returns a DataFrame.  Jobs that store tables write them below the session's
shared checkpoint folder and return what they stored.
"""
