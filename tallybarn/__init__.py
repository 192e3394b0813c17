"""Consolidated accounting and workforce analytics for a group of companies, on Apache Spark."""

from tallybarn.settings import Settings

__all__ = ["Settings"]
__version__ = "0.3.0"
