"""Track flat adverts over time on Spark, turning captured pages into snapshots, changes, reports and statistics."""

__version__ = "0.1.0"
