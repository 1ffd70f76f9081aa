"""Incremental maintenance of the star while flow rows keep landing.

Landed flow rows arrive as Parquet files in a landing folder; Structured
Streaming reads them in arrival order and keeps three stored tables
current: world product totals, member world exports (merged key by key),
and the intra-bloc fact (appended exactly once). Progress and aggregation
state live in a checkpoint folder, so a stopped job restarts where it left
off without losing or double-counting rows.
"""

from tradelens.streaming.flows import (
    flow_stream, run_intra_bloc_fact, run_world_exports_upsert, run_world_totals,
)

__all__ = ["flow_stream", "run_intra_bloc_fact", "run_world_exports_upsert", "run_world_totals"]
