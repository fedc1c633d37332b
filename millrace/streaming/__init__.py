"""Structured Streaming versions of the broker jobs.

Sources are streaming DataFrames with the landed-message columns (``topic,
kafka_partition, kafka_offset, arrival_time, msg_key, payload``): either a Kafka
subscription or a folder of landed message files replayed in arrival order.  The
transforms are the batch ones from ``millrace.plans.messages``.
"""
