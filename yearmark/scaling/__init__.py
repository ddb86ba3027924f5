"""Utilities for distributing large and skewed tables evenly across the cluster."""
