"""Transformations from raw accounting data to conformed tables, and the controls that validate them."""
