"""Structured Streaming jobs: screening, delivery de-duplication and velocity state."""
