"""Structured Streaming: the mirror as a streaming query, replays of stored backlogs,
and receiving-side streams (deduplication, throughput windows)."""
