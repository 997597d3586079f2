"""Structured Streaming jobs: request scoring and quarantine, and landing of raw exports."""
