"""Column expressions shared by the operators; all run inside the JVM."""

from tradelens.functions.bands import (
    GL_BINS, TIER_RANKS, TIERS_BY_CODE, gl_band, gl_bin, hhi_band, tier_rank,
)
from tradelens.functions.codes import (
    chapter, is_ascii_digits, pad_code, product_at, trim_ws, year_from_file_name,
)
from tradelens.functions.numbers import as_col, nan_to_null, parse_decimal, ratio, value_or_zero
from tradelens.functions.text import signed_pct_text, usd_text

__all__ = [
    "GL_BINS", "TIER_RANKS", "TIERS_BY_CODE", "as_col", "chapter", "gl_band", "gl_bin", "hhi_band",
    "is_ascii_digits", "nan_to_null", "pad_code", "parse_decimal", "product_at", "ratio",
    "signed_pct_text", "tier_rank", "trim_ws", "usd_text", "value_or_zero",
    "year_from_file_name",
]
