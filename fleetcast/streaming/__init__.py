"""Structured Streaming jobs: the batch logic of fleetcast applied to landed inputs as they arrive."""
