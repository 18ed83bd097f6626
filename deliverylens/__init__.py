"""Food-delivery analytics on Spark.

Raw order, customer, driver, restaurant, campaign, incentive, app-session and
support-ticket tables become staging tables, enriched facts and reports for
marketing, fleet and customer-service teams.  Every operator is a plain
DataFrame transformation built from Spark's own functions, so the same code
runs on a laptop session or a cluster.
"""

__version__ = "0.1.0"
