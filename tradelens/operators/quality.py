"""Data-quality checks: each returns a DataFrame of findings, empty when clean."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions import is_ascii_digits, year_from_file_name
from tradelens.functions.numbers import is_decimal_text

#: Defects a flow file may carry, in report order.
FLOW_ISSUES = ["year_mismatch", "null_value", "zero_value", "negative_value", "bad_product_code",
               "unknown_country", "self_flow", "bad_quantity", "repeated_row"]


class CheckFailed(RuntimeError):
    """Raised by a build when a blocking check reports findings."""


def check_members(country_codes: DataFrame, members: DataFrame) -> DataFrame:
    """Members without exactly one source country code: iso3, n_codes (0 when absent)."""
    counts = country_codes.groupBy(F.col("country_iso3").alias("iso3")).agg(F.count("*").alias("n"))
    return (members.select("iso3").distinct().join(counts, "iso3", "left")
            .select("iso3", F.coalesce("n", F.lit(0)).cast("long").alias("n_codes"))
            .where(F.col("n_codes") != 1))


def require_empty(findings: DataFrame, what: str) -> None:
    """Stop with :class:`CheckFailed` when a check found anything."""
    sample = findings.limit(5).collect()
    if sample:
        shown = "; ".join(str(r.asDict()) for r in sample)
        raise CheckFailed(f"{what}: {shown}")


def validate_raw_flows(landed: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Rows affected by each defect per file: file_name, issue, n_rows.

    One grouped pass over all columns counts each distinct row; every
    row-level defect is a function of those columns, so defect counts are
    sums of the copy counts, and repeated rows are the copies beyond the
    first. Country codes are checked on the distinct rows, after the shuffle.

    Few rows repeat, so grouping a whole part of a file before the shuffle
    would only hold all of it in memory: rows are dealt out first.
    """
    distinct = landed.repartition(*landed.columns).groupBy(*landed.columns).agg(F.count("*").alias("_n"))
    known = country_codes.select(F.col("country_code").alias("_code")).distinct()
    flagged = (distinct
               .join(known.withColumnRenamed("_code", "i").withColumn("_ki", F.lit(True)), "i", "left")
               .join(known.withColumnRenamed("_code", "j").withColumn("_kj", F.lit(True)), "j", "left"))
    checks = {
        "year_mismatch": F.col("t") != year_from_file_name("file_name"),
        "null_value": F.col("v").isNull(),
        "zero_value": F.col("v") == 0,
        "negative_value": F.col("v") < 0,
        "bad_product_code": ~F.coalesce(is_ascii_digits("k", 5, 6), F.lit(False)),
        "unknown_country": F.col("_ki").isNull() | F.col("_kj").isNull(),
        "self_flow": F.col("i") == F.col("j"),
        "bad_quantity": ~F.coalesce(is_decimal_text("q"), F.lit(False)),
    }
    counts = [F.sum(F.when(F.coalesce(c, F.lit(False)), F.col("_n")).otherwise(0)).alias(name)
              for name, c in checks.items()]
    counts.append(F.sum(F.col("_n") - 1).alias("repeated_row"))
    per_file = flagged.groupBy("file_name").agg(*counts)
    return (per_file.unpivot(["file_name"], FLOW_ISSUES, "issue", "n_rows")
            .select("file_name", "issue", F.col("n_rows").cast("long").alias("n_rows"))
            .where(F.col("n_rows") > 0))


def table_totals(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and summed value of each table: table_name, n_rows, total_value (NULL without a value column)."""
    parts = []
    for name, table in tables.items():
        amount = next((c for c in ("value", "declared_value") if c in table.columns), None)
        total = F.coalesce(F.sum(amount), F.lit(0.0)) if amount else F.lit(None).cast("double")
        parts.append(table.agg(F.count("*").alias("n_rows"), total.alias("total_value"))
                     .select(F.lit(name).alias("table_name"), "n_rows", "total_value"))
    return reduce(DataFrame.unionByName, parts)


def audit_metrics(star: dict[str, DataFrame], cross: DataFrame, lookup: DataFrame) -> DataFrame:
    """Build audit: table_name, year, metric, value.

    Rows per year of the four facts, yearly fact value, the cross-check's
    year span, and the lookup's size and LDC99 fallbacks.
    """
    parts = []
    for name in ("fact_hs6", "world_exports", "world_imports", "world_totals"):
        df = star[name]
        aggs = [F.count("*").cast("double").alias("rows")]
        if name == "fact_hs6":
            aggs.append(F.sum(F.coalesce(F.col("value").cast("double"), F.lit(0.0))).alias("value"))
        metrics = [a for a in (["rows", "value"] if name == "fact_hs6" else ["rows"])]
        parts.append(df.groupBy("year").agg(*aggs)
                     .unpivot(["year"], metrics, "metric", "value")
                     .select(F.lit(name).alias("table_name"), F.col("year").cast("int").alias("year"),
                             "metric", F.col("value").cast("double").alias("value")))
    span = (cross.agg(F.min("year").cast("double").alias("min_year"), F.max("year").cast("double").alias("max_year"))
            .unpivot([], ["min_year", "max_year"], "metric", "value")
            .select(F.lit("crosscheck").alias("table_name"), F.lit(None).cast("int").alias("year"), "metric",
                    "value"))
    look = (lookup.agg(F.count("*").cast("double").alias("rows"),
                       F.count_if(F.col("tech_code") == "LDC99").cast("double").alias("ldc99_fallbacks"))
            .unpivot([], ["rows", "ldc99_fallbacks"], "metric", "value")
            .select(F.lit("lookup_hs6_tech").alias("table_name"), F.lit(None).cast("int").alias("year"), "metric",
                    "value"))
    out = span.unionByName(look)
    for p in parts:
        out = out.unionByName(p)
    return out
