"""Writers for topics and tables."""

from eventflow.sinks.topics import kafka_options, write_topic_messages

__all__ = ["kafka_options", "write_topic_messages"]
