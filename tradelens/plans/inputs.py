"""Lazy access to the landed tables and everything derived from them."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tradelens import sources
from tradelens.operators import dims, flows, reconciliation, star, technology
from tradelens.operators.common import sum_value
from tradelens.session import ensure_checkpoint_dir, shared_root


@dataclass(frozen=True)
class Source:
    """What a job reads, in place of a plain folder.

    ``folder`` holds the landed tables. ``years`` keeps flows from the first to
    the last year given. ``star`` is a stored star: the facts are then read from
    it, only the folders of the wanted years, and the flows are not read again.
    ``dataset`` is the root of a rebuilt dataset, which replaces both: a job then
    reads the version that is live when it starts, dimensions and lookups included.
    """

    folder: str | None = None
    years: tuple[int, int] | None = None
    star: str | None = None
    dataset: str | None = None


class StarSums(NamedTuple):
    """The star's facts as sums over at least year, countries and product."""

    fact: DataFrame
    world_exports: DataFrame
    world_imports: DataFrame
    world_totals: DataFrame


class TradeData:
    """The landed tables of one folder and the star derived from them.

    Every attribute is a lazy DataFrame built on first use; nothing runs
    until an action. The fact and world tables are derived from the raw
    flow rows, so a job's work grows with the landed data.
    """

    def __init__(self, spark: SparkSession, source_dir: str | Source):
        source = source_dir if isinstance(source_dir, Source) else Source(source_dir)
        self.spark = spark
        self.source_dir = (source.folder or source.dataset).rstrip("/")
        self.years = source.years
        self.dataset = sources.live_version(spark, source.dataset) if source.dataset else None
        self.star = self.dataset or source.star

    def in_years(self, table: DataFrame) -> DataFrame:
        return table.where(table["year"].between(*self.years)) if self.years else table

    def _stored(self, name: str) -> DataFrame:
        return self.in_years(sources.read_star_table(self.spark, self.star, name))

    def _whole(self, name: str) -> DataFrame:
        return sources.read_star_table(self.spark, self.dataset, name)

    def landed(self, name: str) -> DataFrame:
        return sources.read_landed(self.spark, self.source_dir, name)

    # landed inputs
    @cached_property
    def landed_flows(self) -> DataFrame:
        return self.landed("trade_flows")

    @cached_property
    def raw_flows(self) -> DataFrame:
        return sources.landed.shape_raw_flows(self.landed_flows)

    @cached_property
    def country_codes(self) -> DataFrame:
        return self.landed("country_codes")

    @cached_property
    def members(self) -> DataFrame:
        if self.dataset:
            return self.dim_country.withColumnRenamed("name", "member_name").drop("country_code").distinct()
        return self.landed("bloc_members")

    @cached_property
    def product_codes(self) -> DataFrame:
        return self.landed("product_codes")

    # star schema
    @cached_property
    def flows(self) -> DataFrame:
        return self.in_years(flows.normalize_flows(self.raw_flows))

    @cached_property
    def dim_country(self) -> DataFrame:
        if self.dataset:
            return self._whole("dim_country")
        return dims.dim_country(self.country_codes, self.members)

    @cached_property
    def member_map(self) -> DataFrame:
        return dims.member_map(self.country_codes, self.members)

    @cached_property
    def dim_product(self) -> DataFrame:
        if self.dataset:
            return self._whole("dim_product")
        return dims.dim_product(self.product_codes)

    @cached_property
    def dim_hs2(self) -> DataFrame:
        if self.dataset:
            return self._whole("dim_hs2")
        return dims.dim_hs2(self.landed("hs_reference"))

    @cached_property
    def chapter_labels(self) -> DataFrame:
        return dims.chapter_labels(self.dim_hs2)

    @cached_property
    def fact(self) -> DataFrame:
        if self.star:
            return self._stored("fact_hs6").select(*star.FACT_COLUMNS)
        return star.intra_bloc_fact(self.flows, self.member_map)

    @cached_property
    def world_exports(self) -> DataFrame:
        if self.star:
            return self._stored("world_exports")
        return star.world_exports(self.flows, self.member_map)

    @cached_property
    def world_imports(self) -> DataFrame:
        if self.star:
            return self._stored("world_imports")
        return star.world_imports(self.flows, self.member_map)

    @cached_property
    def world_totals(self) -> DataFrame:
        if self.star:
            return self._stored("world_totals")
        return star.world_totals(self.flows)

    def _stored_once(self, table: DataFrame) -> DataFrame:
        """``table`` computed once and checkpointed to the shared folder.

        For small sums that a job reads several times: each reader then scans
        the stored sums instead of the flows, also after an executor is lost.
        """
        ensure_checkpoint_dir(self.spark)
        return table.checkpoint(eager=True)

    def sums(self, level: str = "hs6") -> StarSums:
        """The facts summed by year, country and product, for jobs that combine several of them.

        A stored star serves as it is. Otherwise one pass over the flows feeds
        all four; at level 'hs2' their ``hs6`` column holds the chapter.
        """
        if self.star:
            return StarSums(self.fact, self.world_exports, self.world_imports, self.world_totals)
        cube = self._stored_once(star.member_cube(self.flows, self.member_map, level))
        return StarSums(star.fact_sums(cube), star.cube_world_exports(cube), star.cube_world_imports(cube),
                        star.cube_world_totals(cube))

    @cached_property
    def fact_sums(self) -> DataFrame:
        """Intra-bloc trade summed by year, exporter, importer and hs6, for jobs that read it several times."""
        sums = self.fact.groupBy("year", "exporter", "importer", "hs6").agg(sum_value())
        return sums if self.star else self._stored_once(sums)

    @cached_property
    def markets(self) -> DataFrame:
        return dims.market_members(self.members)

    @cached_property
    def pairs(self) -> DataFrame:
        return flows.pair_flows(self.fact)

    # technology
    @cached_property
    def concordance(self) -> DataFrame:
        return technology.read_concordance(self.landed("hs_sitc_map"))

    @cached_property
    def doc_lines(self) -> DataFrame:
        return self.landed("tech_doc_lines")

    @cached_property
    def hierarchy(self) -> DataFrame:
        return technology.parse_hierarchy(self.doc_lines)

    @cached_property
    def tiers(self) -> DataFrame:
        return technology.tier_table(self.spark)

    @cached_property
    def dim_tech(self) -> DataFrame:
        if self.dataset:
            return self._whole("dim_tech")
        return technology.dim_tech(self.doc_lines, self.tiers)

    @cached_property
    def tech_lookup(self) -> DataFrame:
        if self.dataset:
            return self._whole("lookup_hs6_tech")
        return technology.tech_lookup(self.concordance, self.hierarchy)

    @cached_property
    def enriched_fact(self) -> DataFrame:
        return technology.enrich_fact(self.fact, self.tech_lookup, self.dim_tech)

    # reconciliation
    @cached_property
    def crosscheck(self) -> DataFrame:
        if self.dataset:
            return self._whole("crosscheck")
        return reconciliation.crosscheck(self.landed("declared_totals"), self.members)

    @cached_property
    def reconciled(self) -> DataFrame:
        if self.star:
            computed = reconciliation.computed_from_world_tables(self.world_exports, self.world_imports)
        else:
            computed = reconciliation.computed_totals(self.flows, self.member_map)
        return reconciliation.reconcile(computed, self.crosscheck)

    # outputs
    def output_dir(self, name: str) -> str:
        """Default output folder of a write job over this source folder."""
        key = hashlib.sha1(self.source_dir.encode()).hexdigest()[:12]
        return f"{shared_root(self.spark)}/tradelens/{key}/{name}"
