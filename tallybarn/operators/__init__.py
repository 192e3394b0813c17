"""General-purpose, skew-tolerant DataFrame operators with no accounting-specific logic."""
