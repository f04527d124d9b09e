"""The dimensional model: typed staging, dimensions, facts and KPI marts."""
