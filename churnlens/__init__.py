"""churnlens: subscription lifecycle analytics on Spark.

From a customer extract, an aggregated usage extract and an event-level usage
feed, the package cleans and flags records, computes acquisition, conversion,
churn, engagement, feature adoption, power-user and North Star metrics,
validates the data behind them and studies which behaviours go with churn.

Every operator is a function from DataFrames to DataFrames (or a Spark ML
fit), so the same code runs on a laptop and on a cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
