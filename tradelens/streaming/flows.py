"""Streaming jobs over landing flow files."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradelens.operators import dims, flows, star
from tradelens.operators.common import sum_value
from tradelens.sources import read_landed, write_parquet, write_partitioned
from tradelens.sources.landed import LANDED_SCHEMAS, shape_raw_flows

WORLD_EXPORT_KEYS = ["year", "exporter", "hs6"]


def flow_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed flows from landing Parquet files, oldest file first.

    ``landing`` is a folder or glob of files with the landed flow schema.
    """
    reader = spark.readStream.schema(LANDED_SCHEMAS["trade_flows"]).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return flows.normalize_flows(shape_raw_flows(reader.parquet(landing)))


def _start(stream_writer, checkpoint: str, available_now: bool, state_partitions: int | None = None) -> StreamingQuery:
    """Start a query; ``state_partitions`` fixes its number of state partitions.

    A streaming aggregation keeps the shuffle partition count it first
    started with (it is stored in the checkpoint), so the setting only
    matters on the first start; it is applied to the session for the start
    call alone.
    """
    writer = stream_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    if state_partitions is None:
        return writer.start()
    spark = SparkSession.getActiveSession()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def run_world_totals(spark: SparkSession, landing: str, table: str, checkpoint: str, *,
                     max_files_per_trigger: int | None = None, available_now: bool = True,
                     state_partitions: int | None = None) -> StreamingQuery:
    """Keep world totals per year and product current as flow rows land.

    No watermark: a late row, however old its year, updates that year's
    total. The aggregation state (bounded by years times products, not by
    rows) lives in the checkpoint; each micro-batch republishes the
    complete totals, so replaying a batch after a stop writes the same
    table again.
    """
    totals = flow_stream(spark, landing, max_files_per_trigger).groupBy("year", "hs6").agg(sum_value())

    def publish(batch: DataFrame, epoch_id: int) -> None:
        write_partitioned(batch.repartition("year"), table)

    return _start(totals.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, available_now,
                  state_partitions)


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def merge_by_key(spark: SparkSession, changed: DataFrame, table: str, keys: list[str], staging: str,
                 batch_id: int) -> None:
    """Upsert ``changed`` rows into the year-partitioned table at ``table``.

    Rows of untouched keys stay; a touched key's row is replaced by its new
    value. The merged years are first stored whole under ``staging`` and marked
    with the batch; only then are the table's year folders replaced. After a
    stop while folders are being replaced, the replayed batch finds its mark and
    publishes the stored years again, without reading the damaged table. Two
    places take turns, so staging does not grow.
    """
    place = f"{staging}/{batch_id % 2}"
    mark = _read_or_none(spark, f"{place}/mark")
    if mark is None or mark.where(F.col("batch_id") == batch_id).isEmpty():
        changed = changed.persist()
        try:
            current = _read_or_none(spark, table)
            merged = changed
            if current is not None:
                current = current.select(*changed.columns).withColumn("year", F.col("year").cast("int"))
                kept = (current.join(changed.select("year").distinct(), "year", "left_semi")
                        .join(changed.select(*keys), keys, "left_anti"))
                merged = kept.unionByName(changed)
            write_partitioned(merged.repartition("year"), f"{place}/years")
            write_parquet(spark.createDataFrame([(batch_id,)], "batch_id bigint").coalesce(1), f"{place}/mark")
        finally:
            changed.unpersist()
    stored = _read_or_none(spark, f"{place}/years")
    if stored is not None:
        write_partitioned(stored.select(*changed.columns), table, only_present_partitions=True)


def run_world_exports_upsert(spark: SparkSession, landing: str, source_dir: str, table: str, checkpoint: str, *,
                             max_files_per_trigger: int | None = None, available_now: bool = True,
                             state_partitions: int | None = None) -> StreamingQuery:
    """Maintain member world exports by merging changed keys into the stored table.

    The running sums per (year, exporter, hs6) live in the checkpointed
    state; each micro-batch emits only the keys its rows touched, with
    their new totals, and merges them in. Replaying a batch merges the same
    absolute totals again, so a restart never double-counts.
    """
    dim = dims.member_map(read_landed(spark, source_dir, "country_codes"),
                          read_landed(spark, source_dir, "bloc_members"))
    sums = star.world_exports(flow_stream(spark, landing, max_files_per_trigger), dim)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        merge_by_key(spark, batch, table, WORLD_EXPORT_KEYS, f"{checkpoint}-staging", epoch_id)

    return _start(sums.writeStream.outputMode("update").foreachBatch(merge), checkpoint, available_now,
                  state_partitions)


def run_intra_bloc_fact(spark: SparkSession, landing: str, source_dir: str, table: str, checkpoint: str, *,
                        max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Append newly landed intra-bloc flows to the fact table, exactly once.

    A stream-static join with the member codes filters and maps each row;
    the file sink commits each micro-batch through its metadata log, so a
    restart neither loses nor repeats rows.
    """
    dim = dims.member_map(read_landed(spark, source_dir, "country_codes"),
                          read_landed(spark, source_dir, "bloc_members"))
    fact = star.intra_bloc_fact(flow_stream(spark, landing, max_files_per_trigger), dim)
    writer = fact.writeStream.format("parquet").outputMode("append").partitionBy("year").option("path", table)
    return _start(writer, checkpoint, available_now)
