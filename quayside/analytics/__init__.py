"""Business rules and analyses on the staging and fact tables.

Each module defines DataFrame transformations, followed by queries that apply them to the warehouse
at a given location.
"""
