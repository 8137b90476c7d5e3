"""statstar: a PySpark engine that turns paged statistics downloads into a star schema.

The library is a set of DataFrame-to-DataFrame functions with I/O at the edges:

* ``statstar.sources``   - landing tables, CSV pages, request specs and fetching
* ``statstar.functions`` - column expressions (lenient casts, composite keys, CSV text)
* ``statstar.operators`` - reusable relational steps (dedup, current cells, revisions, SCD2)
* ``statstar.sinks``     - catalog tables, partitioned snapshots and landed files
* ``statstar.plans``     - whole jobs: ingest, harmonize, curate and the analysis queries
* ``statstar.streaming`` - Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
