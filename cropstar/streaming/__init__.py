"""Structured Streaming: the record feed and live aggregates."""
