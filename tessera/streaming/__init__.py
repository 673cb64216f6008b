"""Structured Streaming jobs and the keyed table their micro-batches merge into."""

from tessera.streaming.keyed_table import KeyedTable

__all__ = ["KeyedTable"]
