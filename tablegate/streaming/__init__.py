"""Structured Streaming jobs for deliveries, uploads in progress and prediction requests."""
