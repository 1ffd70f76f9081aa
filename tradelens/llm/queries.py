"""The corpus operators applied to the tables of a source folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.decontamination import contaminated_words
from tradelens.llm.licences import scan_licences
from tradelens.llm.line_dedup import repeated_lines
from tradelens.llm.mixing import cycled_weights, mix_places, plan_mix, source_sizes, source_targets, text_words
from tradelens.llm.near_duplicates import duplicate_classes
from tradelens.llm.nearest_vectors import nearest_neighbours
from tradelens.llm.packing import pack_documents
from tradelens.llm.quality_model import learn_quality, quality_score
from tradelens.llm.quality_rules import line_quality
from tradelens.llm.token_alignment import Tokenizers, align_documents
from tradelens.llm.url_rules import UrlRule, judge_urls


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int):
    """Fixed fold of a document: the checksum of its id modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learned quality of every document; a fifth of the ids is held out from learning."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = learn_quality(labels.where(_fold(5) != 0), docs)
    return (docs.select("doc_id", (_fold(5) == 0).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Base counts and the line-first verdict of every document."""
    docs = _table(spark, folder, "documents")
    return docs.select("doc_id", line_quality(F.col("text"), with_text=False).alias("q")).select(
        "doc_id", "q.n_words", "q.word_chars", "q.n_symbols", "q.n_dup_lines", "q.n_repeat_words",
        "q.base_failed", "q.kept", "q.n_failed_lines", "q.failed_words")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of at most 2048 tokens; ids are given by their checksum."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        pieces = pack_documents(_table(spark, folder, "documents"), f.read(), end_id=1)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicate texts that each document belongs to."""
    return duplicate_classes(_table(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 1.5 times all words takes from every document, with weights 5, 2 and 1 in turn."""
    docs = _table(spark, folder, "documents")
    sizes = source_sizes(docs)
    targets = source_targets(sizes, cycled_weights(sizes, (5, 2, 1)), 1.5 * sum(sizes.values()))
    rows = docs.select("doc_id", "source", text_words(F.col("text")).alias("words"))
    mixed = mix_places(rows, F.col("words"), plan_mix(sizes, targets))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken", "source")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of every page's URL by nested example rules."""
    rules = [UrlRule("block", "net"), UrlRule("allow", "example.net", "/en/"), UrlRule("block", "example.com", "/de/"),
             UrlRule("allow", "org", "/fr/")]
    return judge_urls(_table(spark, folder, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in passages of benchmark items; the items are given by a digest of their ids."""
    found = contaminated_words(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    names = F.array_join(F.sort_array(F.transform("items", lambda item: item.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer align in every document."""
    root = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(root, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(root, "piece_bpe_32k.model"), "rb") as b:
        tokenizers = Tokenizers(a.read(), b.read())
    return align_documents(_table(spark, folder, "documents"), tokenizers)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def repeated_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: its lines, and which of them repeat an earlier line."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    gone = repeated_lines(docs).withColumnRenamed("doc_id", "_doc").withColumnRenamed("text", "_text")
    rows = docs.select("doc_id", F.xxhash64("text").alias("text"), F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"))
    return rows.join(gone, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text") == F.col("_text")), "left").select(
        "doc_id", "n_lines", F.coalesce(F.size("lines"), F.lit(0)).alias("n_removed"),
        F.coalesce("lines", F.array().cast("array<int>")).alias("removed_lines"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence passages in all documents."""
    return scan_licences(_table(spark, folder, "documents"))
