"""Approximate aggregations with documented error bounds, based on mergeable sketches."""
