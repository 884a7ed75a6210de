"""Recruiting-pipeline analytics and data quality on Spark.

Reports, quality rules, profiles, loaders and exporters over five tables:
requisitions, candidates, applications, pipeline stages and offers.
"""

from hirescope.schema import Tables, open_tables

__all__ = ["Tables", "open_tables"]
