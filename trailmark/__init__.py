"""Clickstream analytics on Spark: clean hits, build sessions, and report journeys,
exits and conversion as DataFrame functions."""

__version__ = "0.1.0"
