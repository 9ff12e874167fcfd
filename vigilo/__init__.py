"""vigilo: table profiling, drift detection and model-quality monitoring on Apache Spark.

Given a timestamped table or a classifier's prediction log, vigilo profiles every column
by time window, model version and slice, measures drift against the previous window or a
fixed baseline, tracks model quality, saves the results as queryable tables and evaluates
threshold alerts on them. Everything is expressed as DataFrame / Spark SQL operations so
that Catalyst plans it and the work scales with the cluster.
"""

__version__ = "0.1.0"
