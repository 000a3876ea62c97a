"""spendscope: spending-equity analytics on Spark.

Cleans district financial ledgers, merges boundary files, estimates area income
from bracketed survey counts, matches districts to areas with a distributed
point-in-polygon join, and produces quantile summaries, regressions, spending-gap
trends, rankings and map-ready tables, all as DataFrame functions.
"""

__version__ = "0.1.0"
