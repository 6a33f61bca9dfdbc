"""tillstar: a Spark-native retail sales warehouse and analytics library.

Raw invoice lines are profiled and cleaned, a star schema (calendar,
country, product, customer, sales fact) is built, and marts, KPIs, product
ABC classes, RFM segments, k-means clusters, cohort retention, returns and
dashboard slices are computed as DataFrame operators.
"""

__version__ = "0.1.0"
