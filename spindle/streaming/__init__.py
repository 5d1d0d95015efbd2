"""Structured Streaming jobs over the endpoint-action topic.

Sources are the Kafka source or a file-backed topic; sinks are Kafka or
Parquet file sinks, which Spark commits exactly once through their own log.
Every job keeps its source offsets and sink progress under a checkpoint
folder, so a restart resumes where the last committed micro-batch ended.
"""
