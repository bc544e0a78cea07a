"""Basket analytics on Spark.

Turns raw supermarket transaction lines and a product catalogue into
KPIs, rankings, category mix, time series, distribution statistics,
customer correlations, data-quality reports, incremental results and
mined recommendations. Every report is a lazy DataFrame built from
built-in Spark operators; nothing collects fact rows to the driver.
"""

__all__ = ["session"]
