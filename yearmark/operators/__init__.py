"""Composable transformations that take DataFrames rather than paths."""
