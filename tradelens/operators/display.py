"""Wide display forms of the long tables: one column per member or per year.

The long forms are what the jobs compute and store; these pivots only turn
a small result (members x members, members x years) into the grid a page
shows. Pivot columns come from a bounded dimension, listed in display order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Scale of the matrix display: billions of US dollars.
BILLION = 1e9


def _pivot_values(values: DataFrame) -> list:
    """The short, ordered list of pivot values from a one-column dimension."""
    col = values.columns[0]
    return [r[0] for r in values.select(col).distinct().orderBy(col).collect()]


def trade_matrix_wide(matrix: DataFrame, members: DataFrame, unit: float = BILLION) -> DataFrame:
    """exporter plus one column per member importer, values divided by ``unit``.

    Cells without trade stay NULL. Columns follow code-point order of iso3.
    """
    importers = _pivot_values(members.select("iso3"))
    return (matrix.groupBy("exporter")
            .pivot("importer", importers)
            .agg(F.first(F.col("value") / unit))
            .orderBy("exporter"))


def reconciliation_matrix_wide(grid: DataFrame) -> DataFrame:
    """flow, iso3 plus one column per year holding diff_pct, NULL where not compared."""
    years = _pivot_values(grid.select("year"))
    return (grid.groupBy("flow", "iso3")
            .pivot("year", years)
            .agg(F.first("diff_pct"))
            .orderBy("flow", "iso3"))
