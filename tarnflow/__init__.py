"""Event analytics on Spark: ingestion, JSON flattening, metrics and user similarity."""

from tarnflow.session import build_session
from tarnflow.sources.lake import Lake

__all__ = ["Lake", "build_session"]
