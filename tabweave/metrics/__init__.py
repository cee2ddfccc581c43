"""Metrics that compare synthetic tables with real data, and loss functions for the generative networks."""
