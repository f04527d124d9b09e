"""Quayside: a supply-chain data warehouse on PySpark.

It ingests supplier feeds by keyed upsert, transforms them into dimensions, facts and KPI marts,
gates each run on data quality, and serves procurement, inventory and material-flow analyses.
"""

__version__ = "0.1.0"
