"""logmend: repair, validate and analyse business event logs with Spark.

Every operator is a function from DataFrame to DataFrame built from Spark's
built-in expressions, so Catalyst can push filters into the scan, prune
columns and plan shuffles.  Jobs in ``logmend.plans`` compose the operators
and read their inputs from a folder of Parquet tables.
"""

__version__ = "0.1.0"
