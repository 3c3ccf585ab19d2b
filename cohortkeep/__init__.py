"""Spark jobs that keep a research archive's donor records and a file catalog in sync."""

from cohortkeep.settings import Settings

__all__ = ["Settings"]
__version__ = "0.2.0"
