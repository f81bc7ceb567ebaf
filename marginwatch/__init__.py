"""marginwatch: finds where an online shop loses money, as Spark jobs.

From raw users, products, orders and order items it builds cleaned (silver)
tables, a daily revenue and margin summary, a customer 360 view with churn and
value segments, and one table of leakage incidents, gated by data-quality
checks. Further jobs cover analytics, approximate summaries, current-state
upserts, incremental updates, streams and models over the same tables.
"""

__version__ = "0.1.0"
