"""stellate: dimensional-warehouse building blocks on Spark DataFrames.

The package turns raw retail and ERP extracts into type-2 histories,
star-schema dimensions and facts, analytics marts and data-quality reports.
Every job is a composition of built-in DataFrame operations, so Catalyst
plans it and the work is spread over the cluster.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
