"""lodestar: graph, recommendation, stream-frequency and bandit analytics on Spark.

Every operator takes and returns Spark DataFrames; nothing that grows with the
input is collected to the driver. ``lodestar.plans`` binds the operators to the
parquet tables of a data folder, one function per named query.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
