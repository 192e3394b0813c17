"""Categorization and reconciliation of bank account activity."""
