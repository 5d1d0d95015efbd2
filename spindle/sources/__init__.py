"""Readers and writers: text lines, line tables, topics (Kafka or file-backed)."""
