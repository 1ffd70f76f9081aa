"""Reconciliation of computed trade against totals the members declare.

Declared payloads are flattened into a cross-check table; each member's
computed trade with the world per year is compared with its declared world
total, and the comparison is summarised, gridded and reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions import as_col, signed_pct_text, usd_text, value_or_zero
from tradelens.operators.dims import member_codes

#: Partner code of the world in declared payloads, and its iso3 stand-in.
WORLD_CODE = 0
WORLD = "WLD"
#: Default divergence threshold, in percent.
THRESHOLD = 10.0


def crosscheck(payloads: DataFrame, members: DataFrame) -> DataFrame:
    """Flatten declared payloads: year, reporter_iso3, partner_iso3, flow, declared_value.

    Only the latest fetch of each period counts. Elements whose reporter is
    not a member, or whose partner is neither the world (0) nor a member,
    are dropped; repeated elements stay.
    """
    latest = payloads.groupBy("period").agg(F.max("fetched_at").alias("fetched_at"))
    kept = payloads.join(latest, ["period", "fetched_at"], "left_semi")
    elements = kept.select(F.explode("data").alias("e")).select("e.*")
    reporters = members.select(F.col("declared_code").alias("reporterCode"), F.col("iso3").alias("reporter_iso3"))
    partners = members.select(F.col("declared_code").alias("partnerCode"), F.col("iso3").alias("_partner"))
    partner = F.when(F.col("partnerCode") == WORLD_CODE, F.lit(WORLD)).otherwise(F.col("_partner"))
    return (elements.join(reporters, "reporterCode").join(partners, "partnerCode", "left")
            .where(partner.isNotNull())
            .select(F.col("period").try_cast("int").alias("year"), "reporter_iso3", partner.alias("partner_iso3"),
                    F.col("flowCode").alias("flow"), F.col("primaryValue").alias("declared_value")))


def computed_totals(flows: DataFrame, dim: DataFrame) -> DataFrame:
    """Each member's trade with the world per year and flow: flow, year, iso3, computed.

    Flow 'X' sums exports to every destination, 'M' imports from every
    origin. One scan feeds both through a tagged explode and one grouped sum.
    """
    annotated = (flows.join(member_codes(dim, "exporter"), "exporter_code", "left")
                 .join(member_codes(dim, "importer"), "importer_code", "left"))
    tags = F.filter(F.array(
        F.when(F.col("exporter").isNotNull(), F.struct(F.lit("X").alias("flow"), F.col("exporter").alias("iso3"))),
        F.when(F.col("importer").isNotNull(), F.struct(F.lit("M").alias("flow"), F.col("importer").alias("iso3"))),
    ), lambda t: t.isNotNull())
    return (annotated.where(F.col("exporter").isNotNull() | F.col("importer").isNotNull())
            .select(F.explode(tags).alias("_t"), "year", "value")
            .groupBy(F.col("_t.flow").alias("flow"), "year", F.col("_t.iso3").alias("iso3"))
            .agg(F.sum(value_or_zero("value")).alias("computed")))


def computed_from_world_tables(world_exp: DataFrame, world_imp: DataFrame) -> DataFrame:
    """The same totals from stored world tables."""
    x = world_exp.groupBy(F.lit("X").alias("flow"), "year", F.col("exporter").alias("iso3")).agg(
        F.sum(value_or_zero("value")).alias("computed"))
    m = world_imp.groupBy(F.lit("M").alias("flow"), "year", F.col("importer").alias("iso3")).agg(
        F.sum(value_or_zero("value")).alias("computed"))
    return x.unionByName(m)


def difference_pct(amount: Column | str, reference: Column | str) -> Column:
    """(amount - reference) / reference * 100; +/-Infinity against a reference of 0, NULL for 0 against 0."""
    a, r = as_col(amount), as_col(reference)
    return (F.when(a.isNull() | r.isNull(), F.lit(None).cast("double"))
            .when(r == 0, F.when(a > 0, F.lit(float("inf"))).when(a < 0, F.lit(float("-inf"))))
            .otherwise((a - r) / r * 100.0))


def reconcile(computed: DataFrame, cross: DataFrame) -> DataFrame:
    """Computed totals left-matched with declared world totals.

    diff_pct = (computed - declared) / declared * 100; a declared 0 gives
    +/-Infinity for a non-zero total (kept and flagged) and NULL for 0.
    Declared years without computed totals drop out.
    """
    declared = cross.where(F.col("partner_iso3") == WORLD).select(
        "year", "flow", F.col("reporter_iso3").alias("iso3"), F.col("declared_value").alias("declared"))
    return (computed.join(declared, ["flow", "year", "iso3"], "left")
            .select("flow", "year", "iso3", "computed", "declared",
                    difference_pct("computed", "declared").alias("diff_pct")))


def bilateral_reconciliation(fact: DataFrame, cross: DataFrame) -> DataFrame:
    """Each yearly trade total between two members against both members' declarations.

    Computed totals, the exporter's declarations and the importer's, turned
    round, are stacked and grouped once by year and pair, so any of the three
    may be missing. Of several declarations the largest counts.
    """
    none = F.lit(None).cast("double")
    computed = (fact.groupBy("year", "exporter", "importer").agg(F.sum(value_or_zero("value")).alias("computed"))
                .withColumns({"declared_exports": none, "declared_imports": none}))
    outward = F.col("flow") == "X"
    reporter, partner, value = F.col("reporter_iso3"), F.col("partner_iso3"), F.col("declared_value")
    declared = cross.where(F.col("flow").isin("X", "M") & (partner != WORLD) & value.isNotNull()).select(
        "year", F.when(outward, reporter).otherwise(partner).alias("exporter"),
        F.when(outward, partner).otherwise(reporter).alias("importer"), none.alias("computed"),
        F.when(outward, value).alias("declared_exports"), F.when(~outward, value).alias("declared_imports"))
    amounts = ["computed", "declared_exports", "declared_imports"]
    return (computed.unionByName(declared).where(F.col("exporter") != F.col("importer"))
            .groupBy("year", "exporter", "importer").agg(*[F.max(a).alias(a) for a in amounts])
            .select("year", "exporter", "importer", *amounts,
                    difference_pct("computed", "declared_exports").alias("exports_diff_pct"),
                    difference_pct("computed", "declared_imports").alias("imports_diff_pct"),
                    difference_pct("declared_imports", "declared_exports").alias("mirror_diff_pct")))


def reconciliation_summary(rec: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Per flow: n_compared, n_flagged, exact median |diff_pct|, n_gaps.

    The median interpolates between the two middle values; two infinite
    middle values give +Infinity.
    """
    a = F.abs(F.col("diff_pct"))
    med = F.median(a)
    return (rec.groupBy("flow")
            .agg(F.count("diff_pct").alias("n_compared"),
                 F.count_if(a > threshold).alias("n_flagged"),
                 med.alias("_med"),
                 F.count_if(F.col("declared").isNull()).alias("n_gaps"))
            .select("flow", "n_compared", "n_flagged",
                    F.when(F.isnan("_med"), F.lit(float("inf"))).otherwise(F.col("_med")).alias("median_abs_pct"),
                    "n_gaps"))


def approx_reconciliation_median(rec: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per flow: exact n_compared and an approximate median |diff_pct| (rank error 1/accuracy)."""
    return (rec.groupBy("flow")
            .agg(F.count("diff_pct").alias("n_compared"),
                 F.percentile_approx(F.abs(F.col("diff_pct")), 0.5, accuracy).alias("median_abs_pct_approx")))


def reconciliation_matrix(rec: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """Long-form country-by-year grid per flow, countries that never declared included.

    Countries are the flow's reconciled members; years those with at least
    one difference in that flow; a cell with several differences takes the
    largest. Reconciled rows computed by :func:`computed_totals` hold only
    members, so ``members`` may be omitted.

    One lineage, no self-join: each country's differences become a small
    year-to-difference map (bounded by the number of years), the flow's
    years are the union of the maps' keys, and exploding those years gives
    the grid.
    """
    source = rec if members is None else rec.join(members.select("iso3"), "iso3", "left_semi")
    compared = F.col("diff_pct").isNotNull()
    per_country = (source.groupBy("flow", "iso3", "year").agg(F.max("diff_pct").alias("diff_pct"))
                   .groupBy("flow", "iso3")
                   .agg(F.map_from_entries(F.collect_list(
                       F.when(compared, F.struct("year", "diff_pct")))).alias("_diffs")))
    years = F.array_distinct(F.flatten(F.collect_list(F.map_keys("_diffs")).over(Window.partitionBy("flow"))))
    return (per_country.withColumn("_years", years)
            .select("flow", "iso3", "_diffs", F.explode("_years").alias("year"))
            .select("flow", "iso3", F.col("year").cast("int").alias("year"),
                    F.try_element_at("_diffs", F.col("year")).alias("diff_pct")))


def reconciliation_report(rec: DataFrame, members: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Compared rows by descending |diff_pct| per flow, with flag and display texts."""
    w = Window.partitionBy("flow").orderBy(F.desc(F.abs("diff_pct")), F.asc("iso3"), F.asc("year"))
    names = members.select("iso3", F.col("member_name").alias("name"))
    return (rec.where(F.col("diff_pct").isNotNull())
            .join(names, "iso3", "left")
            .select("flow", F.row_number().over(w).alias("rank"), "name", "iso3", "year", "computed", "declared",
                    "diff_pct", (F.abs("diff_pct") > threshold).alias("flagged"),
                    usd_text("computed").alias("computed_text"), usd_text("declared").alias("declared_text"),
                    signed_pct_text("diff_pct").alias("diff_text")))


def reporting_coverage(cross: DataFrame) -> DataFrame:
    """Non-NULL declared values per reporter and year, over partners and both flows."""
    return cross.groupBy("reporter_iso3", "year").agg(F.count("declared_value").alias("cells"))


