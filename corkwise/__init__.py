"""Corkwise: warehouse loads, reports and statistics for wine reviews, on Apache Spark."""

__version__ = "0.1.0"
