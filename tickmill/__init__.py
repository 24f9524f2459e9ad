"""tickmill: market-quote collection on Spark.

Scraped quote pages become poll messages, poll messages become typed price rows, and price rows
become append-only tables with serial ids.  Every step is a DataFrame or Structured Streaming
operator, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
