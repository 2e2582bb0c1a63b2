"""skipwise: point-in-time feature pipelines for skip prediction on Spark.

The library turns play events into daily, lifetime, hourly and sliding-window
features, joins them to labels as they were known at label time, keeps online
tables of the newest values per entity, and trains and scores a skip model in
batch or streaming jobs from one set of feature definitions.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
