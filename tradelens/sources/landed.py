"""Readers of the landed input tables, each with a declared schema.

A landed folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
Schemas are declared, never inferred, so product codes and quantities stay
text with their leading zeros and 'NA' markers intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.functions import year_from_file_name

_ELEMENT_REF = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("parent", T.StringType()),
])

_ELEMENT_DECLARED = T.StructType([
    T.StructField("period", T.StringType()),
    T.StructField("reporterCode", T.LongType()),
    T.StructField("partnerCode", T.LongType()),
    T.StructField("flowCode", T.StringType()),
    T.StructField("primaryValue", T.DoubleType()),
])

#: Declared schemas of the landed tables.
LANDED_SCHEMAS: dict[str, T.StructType] = {
    "trade_flows": T.StructType([
        T.StructField("file_name", T.StringType()),
        T.StructField("t", T.IntegerType()),
        T.StructField("i", T.LongType()),
        T.StructField("j", T.LongType()),
        T.StructField("k", T.StringType()),
        T.StructField("v", T.DoubleType()),
        T.StructField("q", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]),
    "country_codes": T.StructType([
        T.StructField("country_code", T.LongType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("country_iso2", T.StringType()),
        T.StructField("country_iso3", T.StringType()),
    ]),
    "bloc_members": T.StructType([
        T.StructField("iso3", T.StringType()),
        T.StructField("member_name", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("accession", T.IntegerType()),
        T.StructField("declared_code", T.LongType()),
    ]),
    "product_codes": T.StructType([
        T.StructField("code", T.StringType()),
        T.StructField("description", T.StringType()),
    ]),
    "hs_sitc_map": T.StructType([
        T.StructField("line_no", T.LongType()),
        T.StructField("hs_code", T.StringType()),
        T.StructField("hs_description", T.StringType()),
        T.StructField("sitc_code", T.StringType()),
        T.StructField("sitc_description", T.StringType()),
    ]),
    "tech_doc_lines": T.StructType([
        T.StructField("doc", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "hs_reference": T.StructType([
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("results", T.ArrayType(_ELEMENT_REF)),
    ]),
    "declared_totals": T.StructType([
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("period", T.StringType()),
        T.StructField("data", T.ArrayType(_ELEMENT_DECLARED)),
    ]),
}

#: Columns of a raw yearly flow CSV, as the flow source writes them.
RAW_FLOW_CSV_SCHEMA = T.StructType([
    T.StructField("t", T.IntegerType()),
    T.StructField("i", T.LongType()),
    T.StructField("j", T.LongType()),
    T.StructField("k", T.StringType()),
    T.StructField("v", T.DoubleType()),
    T.StructField("q", T.StringType()),
])


def read_landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read landed table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(LANDED_SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_raw_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Landed flow rows as typed raw flows: year, t, i, j, k, v, q.

    The year is the one in the source file's name; ``t`` is carried along
    but never used as the year. ``k`` and ``q`` stay text.
    """
    return shape_raw_flows(read_landed(spark, folder, "trade_flows"))


def shape_raw_flows(landed: DataFrame) -> DataFrame:
    """Project landed flow rows (with ``file_name``) to the raw flow columns."""
    return landed.select(
        year_from_file_name("file_name").alias("year"),
        F.col("t").cast("int").alias("t"),
        F.col("i").cast("int").alias("i"),
        F.col("j").cast("int").alias("j"),
        F.col("k"),
        F.col("v").cast("double").alias("v"),
        F.col("q"),
    )


def read_raw_flow_files(spark: SparkSession, path_glob: str) -> DataFrame:
    """Raw flows straight from the source's yearly CSV files.

    Columns are picked by header name with a declared schema; the year comes
    from each file's name through the hidden ``_metadata`` column.
    """
    df = (spark.read.schema(RAW_FLOW_CSV_SCHEMA)
          .option("header", True).option("enforceSchema", False)
          .csv(path_glob))
    return df.select(
        year_from_file_name(F.col("_metadata.file_name")).alias("year"),
        "t", F.col("i").cast("int").alias("i"), F.col("j").cast("int").alias("j"),
        "k", "v", "q",
    )


def read_country_codes(spark: SparkSession, folder: str) -> DataFrame:
    return read_landed(spark, folder, "country_codes")


def read_bloc_members(spark: SparkSession, folder: str) -> DataFrame:
    return read_landed(spark, folder, "bloc_members")


def read_product_codes(spark: SparkSession, folder: str) -> DataFrame:
    return read_landed(spark, folder, "product_codes")


def read_sitc_concordance(spark: SparkSession, folder: str) -> DataFrame:
    return read_landed(spark, folder, "hs_sitc_map")


def read_tech_doc_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_landed(spark, folder, "tech_doc_lines")


def read_hs_reference(spark: SparkSession, folder: str) -> DataFrame:
    return read_landed(spark, folder, "hs_reference")


def read_declared_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return read_landed(spark, folder, "declared_totals")


#: Columns of the concordance file, by their header names.
CONCORDANCE_HS = "HS 2012 Product Code"
CONCORDANCE_SITC = "SITC Revision 3 Product Code"


def read_concordance_file(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """The product-to-SITC concordance straight from its Latin-1 CSV file.

    Returns the landed concordance shape (line_no, hs_code, hs_description,
    sitc_code, sitc_description) with codes kept as text. Columns are picked
    by header name. ``line_no`` follows the file's order (Spark numbers rows
    in split order, so the later of two lines always has the larger number),
    which is all that the keep-the-later-line rule needs.
    """
    df = (spark.read.option("header", True).option("encoding", encoding).option("escape", '"')
          .option("inferSchema", False).csv(path))
    return df.select(
        (F.monotonically_increasing_id() + 1).alias("line_no"),
        F.col(f"`{CONCORDANCE_HS}`").alias("hs_code"),
        F.lit(None).cast("string").alias("hs_description"),
        F.col(f"`{CONCORDANCE_SITC}`").alias("sitc_code"),
        F.lit(None).cast("string").alias("sitc_description"),
    )


def read_document_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text documents as numbered lines: doc (file name), line_no from 1, line.

    Each document is read whole and split on line breaks, so line numbers
    are exact; the category document is fixed-size reference text.
    """
    docs = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias("doc"), F.split(F.col("value"), r"\r?\n").alias("lines"))
    return docs.select("doc", F.posexplode("lines").alias("pos", "line")).select(
        "doc", (F.col("pos") + 1).cast("long").alias("line_no"), "line")


def read_reference_payload(spark: SparkSession, path: str) -> DataFrame:
    """Fetched chapter reference JSON files as the landed ``hs_reference`` shape.

    ``fetched_at`` is the file's modification time, the moment it landed.
    """
    schema = T.StructType([T.StructField("results", LANDED_SCHEMAS["hs_reference"]["results"].dataType)])
    df = spark.read.schema(schema).option("multiLine", True).json(path)
    return df.select(F.col("_metadata.file_modification_time").alias("fetched_at"), "results")


def read_declared_payload_files(spark: SparkSession, path: str) -> DataFrame:
    """Fetched declared-totals JSON files as the landed ``declared_totals`` shape.

    The requested period is the period of the payload's elements; the fetch
    time is the file's modification time.
    """
    schema = T.StructType([T.StructField("data", LANDED_SCHEMAS["declared_totals"]["data"].dataType)])
    df = spark.read.schema(schema).option("multiLine", True).json(path)
    return df.select(F.col("_metadata.file_modification_time").alias("fetched_at"),
                     F.get(F.col("data"), 0)["period"].alias("period"), "data")
