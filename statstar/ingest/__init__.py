"""Ingestion: download specs -> API requests -> fetched pages landed as CSV files.

The request grid and URLs are plain DataFrame expressions.  Fetching runs inside
Spark tasks (``mapInPandas``): each task walks the pages of its slices in order,
paces itself to its share of the caller's request budget, and writes each
successful body straight to the landing zone, so bodies never pass through the
driver or a shuffle.  Every request is logged, and a stopped run is finished from its log.
"""
from statstar.ingest.fetch import fetch_and_land, http_transport, landed_path, FETCH_LOG_SCHEMA

__all__ = [
    
    "fetch_and_land", "http_transport", "landed_path", "FETCH_LOG_SCHEMA",
]
