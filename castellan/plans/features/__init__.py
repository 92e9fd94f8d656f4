"""Measurement features: staging view, fitted transforms and the wide feature table."""
