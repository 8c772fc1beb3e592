"""Structured Streaming: sinks, triggers, recovery, offsets and keyed state."""
