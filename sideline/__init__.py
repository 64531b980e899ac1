"""sideline: head-to-head contest analytics on Spark.

Ingests scraped box scores and market lines, builds point-in-time team form
and matchup differentials, trains and applies prediction models, turns win
probabilities into point spreads, and backtests picks against the line.
"""
