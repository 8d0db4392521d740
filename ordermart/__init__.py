"""ordermart: an order-line warehouse on Spark.

Cleans raw order-line extracts, loads them into a typed staging table with lineage,
models staging as a star schema with dense surrogate keys and enforced constraints,
and reports sales, profit and discount KPIs with data-quality checks.

Every step is a DataFrame-to-DataFrame function, so the whole chain is one lazy
plan that Catalyst optimises and that scales with the cluster.
"""

__version__ = "0.1.0"
