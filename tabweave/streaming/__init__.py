"""Structured Streaming jobs for encoding, value counting, monitoring and data generation."""
