"""eventide: event analytics on Spark DataFrames and Structured Streaming.

Trending items and pages, page views and unique visitors, marketing and ad
counts, click-fraud filtering, login-failure and order-timeout detection,
payment reconciliation, sensor alerts and change-log replication, each written
as a plain DataFrame job that Catalyst plans and Spark distributes.
"""

__version__ = "0.1.0"
