"""Structured Streaming jobs over the topic: landing, archive, silver, hourly marts, current state.

All jobs read the topic as a stream of message rows (see
:func:`sensorlake.operators.landing.from_kafka` for Spark's Kafka source),
collapse repeated deliveries with watermark-bounded deduplication, and keep
their progress in a checkpoint, so a stopped job restarts where it left off.
"""
