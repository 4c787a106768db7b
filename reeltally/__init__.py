"""Sales and content analytics for social channels, on Spark.

Transforms manually entered order sheets and daily video counters into cleaned orders, daily
deltas, posting quota and target attainment reports, and data quality checks.
"""

__version__ = "0.1.0"
