"""wardline: longitudinal patient-record analytics on Spark.

Operators take and return DataFrames; ``plans`` composes them into jobs that
read the raw tables, write their intermediate outputs and return a result.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
