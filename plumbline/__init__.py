"""Data quality, reconciliation and reporting jobs for Apache Spark."""

from plumbline.settings import Settings

__all__ = ["Settings"]
