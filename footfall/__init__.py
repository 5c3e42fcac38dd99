"""Footfall: click, session and order analytics for an online store, built on Spark."""

from footfall.runtime import build_session
from footfall.sources.lake import Lake

__all__ = ["Lake", "build_session"]
__version__ = "0.1.0"
