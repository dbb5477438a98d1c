"""Shelf-life operations analytics for grocery chains, built on PySpark."""

from shelfwatch.config import Run
from shelfwatch.sources.catalog import Sources
from shelfwatch.sources.tables import Table

__all__ = ["Run", "Sources", "Table"]
