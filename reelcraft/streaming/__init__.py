"""Structured Streaming jobs: CPU utilisation kept current from a sample
stream and key-value state kept from a write stream, both restartable from
their checkpoints."""
