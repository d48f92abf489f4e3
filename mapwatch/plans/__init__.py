"""Jobs: each function takes ``(spark, root)``, reads the tables under ``root`` and returns a DataFrame.

``root`` is a folder holding one Parquet table per name (``<root>/<name>.parquet``).
Parameters beyond the root keep the defaults the reports use; the operators in
:mod:`mapwatch.operators` take them explicitly.
"""
