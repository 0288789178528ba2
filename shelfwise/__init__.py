"""shelfwise: retail inventory analytics on Apache Spark.

Daily stock records delivered by stores are landed, checked, normalised into
store, product, inventory, sales, order, weather and forecast tables, and
turned into stock, replenishment, turnover and KPI reports.  Every operator is
a function from DataFrames to a DataFrame, so Catalyst sees one plan per
report and can push filters and column pruning down to the Parquet scans.
"""

__version__ = "0.1.0"
