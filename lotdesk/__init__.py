"""lotdesk: auction-notice analytics on Spark.

Captured listing pages and dated feed exports go in; conformed listings, browse
queries, history reports and deadline-alert digests come out. Every job is a
DataFrame plan: parsing of raw text happens in built-in column expressions, and
only HTML extraction runs in Python workers (Arrow batches, one parse per page).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
