"""Grain load processing for exports from the scale and delivery system."""
