"""Topic messages: building, publishing, reading, decoding and landing them.

A topic is reached through a transport: ``KafkaTopics`` on a cluster with a
broker, or ``FileTopics``, a folder of Parquet envelope files per topic that
Structured Streaming reads as a file source.  Landing and decoding are
streaming queries with checkpoints, so a restart carries on where the last
run stopped.
"""
from meterlens.streaming.messages import key_by_column, key_by_sequence, sensor_messages

__all__ = [
     "key_by_column", "key_by_sequence", "sensor_messages",
    
]
