"""Build jobs: raw flows to the stored star schema, dimensions and audits."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions import year_from_file_name
from tradelens.operators import dims, flows, quality, star
from tradelens.operators.star import FACT_COLUMNS
from tradelens.plans.inputs import TradeData
from tradelens.plans.technology import build_tech_lookup, require_valid_categories
from tradelens.sources import (
    STAR_FACTS, new_version, publish, read_csv_table, read_star_table, write_csv_sorted, write_parquet,
    write_partitioned, write_year,
)
from tradelens.sources.dataset import MANIFEST
from tradelens.sources.landed import shape_raw_flows

#: Year the single-year rebuild job replaces by default.
REBUILD_YEAR = 2019


def read_raw_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed flow rows with the year taken from the file name; codes stay text."""
    return TradeData(spark, source_dir).raw_flows


def normalize_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed flows: padded codes, US dollars, parsed quantities."""
    return TradeData(spark, source_dir).flows


def dim_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Member country dimension."""
    return TradeData(spark, source_dir).dim_country


def check_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members without exactly one source country code."""
    d = TradeData(spark, source_dir)
    return quality.check_members(d.country_codes, d.members)


def world_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each member's exports to all destinations by year and product."""
    return TradeData(spark, source_dir).world_exports


def world_imports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each member's imports from all origins by year and product."""
    return TradeData(spark, source_dir).world_imports


def world_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """World trade by year and product."""
    return TradeData(spark, source_dir).world_totals


def load_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """World tables with the chapter attached, as the analysis layer reads them."""
    d = TradeData(spark, source_dir)
    if d.star:
        return star.load_star(d.world_exports, d.world_imports)
    return star.load_star_from_flows(d.flows, d.member_map)


def label_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Display labels of every traded code at chapter and six-digit level."""
    d = TradeData(spark, source_dir)
    return dims.label_products(d.fact, d.dim_product, d.dim_hs2)


def validate_raw_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Defect counts per landed flow file."""
    d = TradeData(spark, source_dir)
    return quality.validate_raw_flows(d.landed_flows, d.country_codes)


def dim_product(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Product dimension, written as Parquet."""
    d = TradeData(spark, source_dir)
    out = (out_dir or d.output_dir("dim_product")).rstrip("/")
    write_parquet(d.dim_product, out)
    return spark.read.parquet(out)


def build_dim_hs2(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Chapter dimension from the reference payload, written as CSV sorted by hs2."""
    d = TradeData(spark, source_dir)
    out = (out_dir or d.output_dir("dim_hs2")).rstrip("/")
    write_csv_sorted(d.dim_hs2, out, "hs2")
    return read_csv_table(spark, out, "hs2 string, desc_en string")


def _require_members(d: TradeData) -> None:
    quality.require_empty(quality.check_members(d.country_codes, d.members), "members without exactly one country code")


def _run_together(actions: list) -> None:
    """Run independent write actions as concurrent Spark jobs and wait for all.

    Each small table is its own job; submitting them from separate threads
    lets the scheduler overlap them instead of leaving cores idle between
    jobs. The first failure is raised after all have finished.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        futures = [pool.submit(action) for action in actions]
    for future in futures:
        future.result()


def _write_star(d: TradeData, flows_df: DataFrame, out: str, year: int | None = None) -> None:
    """Write the four facts from one scan of the flows; only the folders of ``year`` if it is given.

    One grouped pass sums flows by year, member-or-NULL exporter and importer
    and hs6, and keeps the single values of intra-bloc flows apart with their
    number of equal rows. The result, bounded by the intra-bloc rows and the
    sums, is persisted; the fact repeats its rows and the world tables are sums.
    """
    own = F.col("exporter").isNotNull() & F.col("importer").isNotNull()
    annotated = star.annotate_members(flows_df, d.member_map)
    grouped = (annotated.withColumn("own_value", F.when(own, F.col("value"))).withColumn("own_qty", F.when(own, F.col("qty")))
               .groupBy("year", "exporter", "importer", "hs6", "own_value", "own_qty")
               .agg(F.sum(F.coalesce("value", F.lit(0.0))).alias("value"), F.count("*").alias("n"))
               .persist(StorageLevel.MEMORY_AND_DISK))
    fact = (grouped.where(own).withColumn("value", F.col("own_value")).withColumn("qty", F.col("own_qty"))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n")))).select(*annotated.columns))
    tables = {
        "fact_hs6": fact,
        "world_exports": star.cube_world_exports(grouped).repartition("year"),
        "world_imports": star.cube_world_imports(grouped).repartition("year"),
        "world_totals": star.cube_world_totals(grouped).repartition("year"),
    }
    try:
        _run_together([(lambda name=name, table=table: write_partitioned(table, f"{out}/{name}") if year is None
                        else write_year(table, f"{out}/{name}", year)) for name, table in tables.items()])
    finally:
        grouped.unpersist()


def build_star_schema(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the star from the landed flows and return the stored fact.

    Stops before writing when a member lacks exactly one country code.
    Writes fact_hs6 and the three world tables partitioned by year, and the
    member and product dimensions, replacing earlier output. A mark beside
    them says whether the build came to its end.
    """
    d = TradeData(spark, source_dir)
    _require_members(d)
    out = (out_dir or d.output_dir("star")).rstrip("/")
    _mark_star(spark, out, complete=False)
    _write_star(d, d.flows, out)
    _run_together([lambda: write_parquet(d.dim_country, f"{out}/dim_country"),
                   lambda: write_parquet(d.dim_product, f"{out}/dim_product")])
    _mark_star(spark, out, complete=True)
    return read_star_table(spark, out, "fact_hs6").select(*FACT_COLUMNS)


def _mark_star(spark: SparkSession, out: str, complete: bool) -> None:
    write_parquet(spark.range(1).select(F.lit(complete).alias("complete")), f"{out}/build_state")


def _star_is_complete(spark: SparkSession, out: str) -> bool:
    """Whether a full build of the star came to its end; a build that stopped leaves no mark or a negative one."""
    try:
        return bool(spark.read.schema("complete boolean").parquet(f"{out}/build_state").agg(F.min("complete")).first()[0])
    except AnalysisException:
        return False


def rebuild_star_year(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                      year: int = REBUILD_YEAR) -> DataFrame:
    """Rebuild one year of the four facts from that year's landed file.

    Reads only rows whose file name carries ``year`` and replaces only that
    year's folders, also when no row of the year is left; other years stay
    untouched. A rerun after a stop gives the same content. Builds
    the whole star first when there is none or its build stopped. Returns row counts and value
    totals of the rebuilt year, read back from the stored tables. Like the
    full build, it stops before writing when a member lacks exactly one
    country code.
    """
    d = TradeData(spark, source_dir)
    _require_members(d)
    out = (out_dir or d.output_dir("star")).rstrip("/")
    if not _star_is_complete(spark, out):
        build_star_schema(spark, source_dir, out)
    landed = d.landed_flows.where(F.col("file_name").contains(f"_y{year}"))
    landed = landed.where(year_from_file_name("file_name") == year)
    _write_star(d, flows.normalize_flows(shape_raw_flows(landed)), out, year)
    return quality.table_totals({name: read_star_table(spark, out, name).where(F.col("year") == year)
                                 for name in STAR_FACTS})


def rebuild_dataset(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild all ten stored tables and put them live together.

    Everything is validated first. The tables then go to a folder of their own,
    are read back and counted, and the switch comes last, so a stop at any point
    leaves the earlier dataset live (see :mod:`tradelens.sources.dataset`).
    Returns row counts and value totals by table.
    """
    d = TradeData(spark, source_dir)
    root = (out_dir or d.output_dir("dataset")).rstrip("/")
    _require_members(d)
    require_valid_categories(d)
    folder = new_version(spark, root)
    _write_star(d, d.flows, folder)
    small = {"crosscheck": d.crosscheck, "dim_country": d.dim_country, "dim_product": d.dim_product, "dim_hs2": d.dim_hs2,
             "lookup_hs6_tech": d.tech_lookup, "dim_tech": d.dim_tech}
    _run_together([lambda name=name, table=table: write_parquet(table, f"{folder}/{name}")
                   for name, table in small.items()])
    publish(quality.table_totals({name: read_star_table(spark, folder, name) for name in (*STAR_FACTS, *small)}), folder)
    return spark.read.parquet(f"{folder}/{MANIFEST}").drop("version")


def build_audit(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the star, the technology lookup and the cross-check, then audit them."""
    d = TradeData(spark, source_dir)
    root = (out_dir or d.output_dir("audit")).rstrip("/")
    build_star_schema(spark, source_dir, f"{root}/star")
    lookup = build_tech_lookup(spark, source_dir, f"{root}/tech")
    write_parquet(d.crosscheck, f"{root}/crosscheck")
    stored = {name: read_star_table(spark, f"{root}/star", name) for name in STAR_FACTS}
    cross = spark.read.parquet(f"{root}/crosscheck")
    return quality.audit_metrics(stored, cross, lookup)
