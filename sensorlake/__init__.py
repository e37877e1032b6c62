"""Sensor telemetry lakehouse on Spark.

Lands factory sensor messages and batch files, refines them into typed readings,
keeps the current state and value history of every sensor, and builds the hourly
marts, dashboard data and data-quality checks on top, all as DataFrame operators
and Structured Streaming jobs.
"""

__version__ = "0.1.0"
