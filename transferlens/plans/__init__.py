"""Whole jobs: read the service tables of a data folder, run operators, write outputs."""
