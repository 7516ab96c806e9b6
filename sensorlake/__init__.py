"""Windowed sensor-telemetry analytics on Spark.

Readings of device types arrive as JSON messages on a topic or as typed
archive rows. The library parses them under two profiles, groups them into
event-time windows per type id, computes mean temperature and exact median
humidity, enriches results with type names and publishes JSON records, in
batch and in Structured Streaming.
"""
