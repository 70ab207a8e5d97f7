"""Jobs: read the tables under a folder, run operators with the standard
arguments, publish what they change, and return the result DataFrame.

Every job takes ``(spark, root)`` where ``root`` is a folder holding one
``<table>.parquet`` per table.
"""
