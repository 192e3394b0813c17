"""Suggestion models for accounting data. Models are DataFrames, trained with aggregations and scored with joins."""
