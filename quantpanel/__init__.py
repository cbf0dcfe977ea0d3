"""Spark-native analytics for daily-bar equity portfolios.

Every operator takes and returns Spark DataFrames and stays lazy: bars are
ingested, cleaned and turned into features and labels; return models are
cross-validated and fitted with MLlib; covariances, portfolios, rebalancing
orders and account analytics are computed for many symbols, dates and
accounts at once.  Only sinks, model fits and explicit checks start jobs.
"""

__version__ = "0.1.0"
