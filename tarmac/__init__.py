"""tarmac: road traffic, freight, telemetry and mesh analytics on Apache Spark.

Every operator is a plain function from DataFrames to a DataFrame, built on the
DataFrame API so Catalyst can push filters and projections into the scans and
pick join strategies at runtime.  Job functions in :mod:`tarmac.plans` read the
stored tables from a folder and compose the operators.
"""

__version__ = "0.1.0"
