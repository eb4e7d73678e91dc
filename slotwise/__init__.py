"""slotwise: warehouse slotting analytics on Spark.

From product, zone, location, stock and order tables, slotwise validates the
data, measures demand and space use, flags badly placed products and
overloaded zones, ranks findings into a review queue, compares weighting
lenses, assigns products to zones under slot limits, and measures what a
layout plan changes in travel, workload balance and throughput.

Every operator is a function from DataFrames (plus a frozen config) to a lazy
DataFrame, so Catalyst sees whole plans and Spark does the heavy lifting.
"""

__version__ = "0.1.0"
