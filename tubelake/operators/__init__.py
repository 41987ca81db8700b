"""Reusable DataFrame operators: snapshot selection, ranking and sketches."""
