"""Bands, bins and fixed category orders used by the indicators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradelens.functions.numbers import as_col

#: Technology tier of each technology category, with the tier's display
#: rank: LDC01 primary; LDC02-03 resource-based; LDC04-05 low; LDC06-08
#: medium; LDC09-10 high; LDC99 unclassified.
TIERS_BY_CODE = [
    ("LDC01", "Primary", 1),
    ("LDC02", "Resource-based", 2),
    ("LDC03", "Resource-based", 2),
    ("LDC04", "Low technology", 3),
    ("LDC05", "Low technology", 3),
    ("LDC06", "Medium technology", 4),
    ("LDC07", "Medium technology", 4),
    ("LDC08", "Medium technology", 4),
    ("LDC09", "High technology", 5),
    ("LDC10", "High technology", 5),
    ("LDC99", "Unclassified", 6),
]

#: Tier names in display order.
TIER_RANKS = {
    "Primary": 1,
    "Resource-based": 2,
    "Low technology": 3,
    "Medium technology": 4,
    "High technology": 5,
    "Unclassified": 6,
}

#: Tier of products without a category.
UNCLASSIFIED = "Unclassified"

#: Grubel-Lloyd histogram bins, right-closed, in display order.
GL_BINS = ["0-20", "20-40", "40-60", "60-80", "80-100"]


def tier_rank(tier: Column | str) -> Column:
    """Display rank of a tier name (1 primary ... 6 unclassified)."""
    t = as_col(tier)
    expr = None
    for name, rank in TIER_RANKS.items():
        expr = (F.when(t == name, F.lit(rank)) if expr is None
                else expr.when(t == name, F.lit(rank)))
    return expr


def hhi_band(hhi: Column | str) -> Column:
    """'low' below 0.15, 'moderate' below 0.25, else 'high'; NULL stays NULL."""
    h = as_col(hhi)
    return (F.when(h.isNull(), F.lit(None).cast("string"))
            .when(h < 0.15, "low").when(h < 0.25, "moderate").otherwise("high"))


def gl_band(gl: Column | str) -> Column:
    """'high' from 60, 'moderate' from 30, else 'low'; NULL stays NULL."""
    g = as_col(gl)
    return (F.when(g >= 60, "high").when(g >= 30, "moderate")
            .when(g.isNotNull(), "low"))


def gl_bin(gl: Column | str) -> Column:
    """Right-closed 20-point bin of a Grubel-Lloyd index ('0-20' holds 0 and 20)."""
    g = as_col(gl)
    return (F.when(g <= 20, GL_BINS[0]).when(g <= 40, GL_BINS[1])
            .when(g <= 60, GL_BINS[2]).when(g <= 80, GL_BINS[3])
            .when(g.isNotNull(), GL_BINS[4]))
