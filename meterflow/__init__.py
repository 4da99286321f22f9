"""Batch and streaming analytics for cab trips and cumulative meter telemetry, on PySpark."""

__version__ = "0.1.0"
