"""Sources: landing tables, landed CSV pages and catalog tables."""

from statstar.sources.landing import landing_table, LANDING_TABLES

__all__ = [
    "landing_table", "LANDING_TABLES",
    
]
