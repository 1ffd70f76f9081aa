"""Writers and readers of the stored star schema.

Facts are Parquet partitioned by year, so a query on a year range reads only
those folders. Small lookups are written as UTF-8 CSV with a header, sorted
by key through a range-partitioned sort (the part files are in key order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: The four fact tables of the star, all partitioned by year.
STAR_FACTS = ("fact_hs6", "world_exports", "world_imports", "world_totals")
#: Their columns; declared, so that a table without rows can be read too.
STAR_SCHEMAS = {
    "fact_hs6": "exporter string, importer string, hs6 string, value double, qty double, year int",
    "world_exports": "exporter string, hs6 string, value double, year int",
    "world_imports": "importer string, hs6 string, value double, year int",
    "world_totals": "hs6 string, value double, year int",
}


def write_partitioned(df: DataFrame, path: str, *, only_present_partitions: bool = False) -> None:
    """Write ``df`` as Parquet partitioned by year, replacing earlier output.

    With ``only_present_partitions`` only the year folders that ``df`` holds
    are replaced (dynamic partition overwrite) and other years stay as they
    are; Spark stages the new files and swaps each folder at commit, so a
    rerun after a stop gives the same content.
    """
    writer = df.write.mode("overwrite").partitionBy("year")
    if only_present_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def write_year(df: DataFrame, path: str, year: int) -> None:
    """Replace the table's folder of one year by the year's rows of ``df``, of which there may be none."""
    df.where(df["year"] == year).drop("year").write.mode("overwrite").parquet(f"{path}/year={year}")


def write_parquet(df: DataFrame, path: str) -> None:
    """Write an unpartitioned table as Parquet, replacing earlier output."""
    df.write.mode("overwrite").parquet(path)


def write_csv_sorted(df: DataFrame, path: str, key: str) -> None:
    """Write a lookup as UTF-8 CSV with a header, sorted by ``key``."""
    (df.orderBy(key).write.mode("overwrite")
     .option("header", True).option("encoding", "UTF-8").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_csv_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a lookup written by :func:`write_csv_sorted` with its declared schema."""
    return (spark.read.schema(schema).option("header", True).option("escape", '"')
            .option("multiLine", True).csv(path))


def read_star_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored table; the facts come with their declared columns, year an INT."""
    reader = spark.read.schema(STAR_SCHEMAS[name]) if name in STAR_SCHEMAS else spark.read
    return reader.parquet(f"{root.rstrip('/')}/{name}")


def load_star(spark: SparkSession, star_dir: str, lookup_dir: str | None = None,
              chapters_dir: str | None = None) -> dict[str, DataFrame]:
    """The stored star as named tables, the way the analysis layer reads it.

    Returns fact_hs6, world_exports, world_imports and world_totals (the
    three world tables with ``hs2`` attached), dim_country and dim_product;
    with ``lookup_dir`` (as written by the technology build) also
    lookup_hs6_tech and dim_tech, and with ``chapters_dir`` dim_hs2. Codes
    are read as text; year filters on any fact prune its year folders.
    """
    from pyspark.sql import functions as F

    root = star_dir.rstrip("/")
    tables = {name: read_star_table(spark, root, name) for name in STAR_FACTS}
    for name in ("world_exports", "world_imports", "world_totals"):
        tables[name] = tables[name].withColumn("hs2", F.substring("hs6", 1, 2))
    tables["dim_country"] = spark.read.parquet(f"{root}/dim_country")
    tables["dim_product"] = spark.read.parquet(f"{root}/dim_product")
    if lookup_dir:
        look = lookup_dir.rstrip("/")
        tables["lookup_hs6_tech"] = read_csv_table(spark, f"{look}/lookup_hs6_tech",
                                                   "hs6 string, sitc3 string, tech_code string")
        tables["dim_tech"] = read_csv_table(spark, f"{look}/dim_tech",
                                            "tech_code string, label_en string, tier string, tier_rank int")
    if chapters_dir:
        tables["dim_hs2"] = read_csv_table(spark, chapters_dir, "hs2 string, desc_en string")
    return tables
