"""Structured Streaming jobs and sinks: keyed upserts, stateful detectors, alerts."""
