"""Readers and writers: landed tables, topic parsing and quarantine, dimension
readers, JSON/text/Kafka sinks and seeded synthetic readings."""
