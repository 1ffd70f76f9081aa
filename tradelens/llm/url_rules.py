"""Judge URLs by nested host and path rules with a distributed sort-merge sweep.

Host labels are written in reverse order, so a host and all its subdomains form
one interval of keys, and such intervals nest. URLs are dealt to ranges of keys;
a rule goes to every range that it overlaps. In a range, one pass over URLs and
rules in order of keys keeps a stack of the rules that hold at the current host.

A null URL, or one without ``://``, has an empty host and path.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Keys that the ranges are cut from, about; a fixed share of all by hash.
SAMPLE_KEYS = 10_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for a host with its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """Host after the first ``://``, with ASCII letters in lower case."""
    return F.coalesce(F.translate(F.regexp_extract(_rest(url), r"^([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Path between the host and the query or fragment."""
    return F.coalesce(F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _rest(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url)))


def host_key(host: str) -> str:
    """Reversed labels, each closed by U+0001; a subdomain's key starts with its parent's."""
    return "".join(label + "\x01" for label in reversed(host.split("."))) if host else ""


def sweep(batches: Iterator[pa.RecordBatch], rules: Sequence[UrlRule]) -> Iterator[pa.RecordBatch]:
    """Judge rows in order of (range, key), where ``opens`` marks the start of a rule's interval."""
    held: list[tuple[str, UrlRule]] = []
    current = None
    for batch in batches:
        found, urls = [], []
        rows = zip(*(batch.column(name).to_pylist() for name in ("part", "key", "path", "opens")), strict=True)
        for row, (part, key, path, opens) in enumerate(rows):
            if part != current:
                current, held = part, []
            while held and not key.startswith(held[-1][0]):
                held.pop()
            if opens is not None:
                held.append((key, rules[opens]))
                continue
            fitting = [rule for _, rule in held if path.startswith(rule.path)]
            found.append(max(fitting, key=lambda rule: (len(rule.host + rule.path), rule.host), default=None))
            urls.append(row)
        if urls:
            yield pa.RecordBatch.from_arrays([
                batch.column("row").take(pa.array(urls)),
                pa.array([rule and rule.host + rule.path for rule in found], pa.string()),
                pa.array([rule and rule.verdict for rule in found], pa.string())], names=["row", "rule", "verdict"])


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], otherwise: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to pages with a ``url``.

    The longest fitting rule wins; without one, ``rule`` is null and the verdict
    is ``otherwise``. Columns of ``pages`` with these names are replaced.
    """
    spark = pages.sparkSession
    added = ("host", "path", "rule", "verdict")
    own = F.struct(*(F.col(f"`{name}`") for name in pages.columns if name not in added),
                   url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    labels = F.transform(F.reverse(F.split("row.host", r"\.")), lambda label: F.concat(label, F.lit("\x01")))
    keyed = pages.select(own.alias("row")).select(
        "row", F.when(F.col("row.host") == "", "").otherwise(F.array_join(labels, "")).alias("key"),
        F.col("row.path").alias("path"), F.xxhash64("row").alias("salt"))
    # Equal URLs lie apart by their salt, so one frequent URL fills several ranges.
    share = int(min(1.0, SAMPLE_KEYS / max(1, pages.count())) * 1_000_000_000)
    sample = keyed.select("key", "salt").where(F.pmod(F.xxhash64("salt"), F.lit(1_000_000_000)) < share).collect()
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = sorted((r["key"], r["salt"]) for r in sample)
    cuts = [ordered[len(ordered) * k // parts] for k in range(1, parts)] if ordered else []

    @F.arrow_udf("int")
    def part_of(key: pa.Array, salt: pa.Array) -> pa.Array:
        return pa.array([bisect_right(cuts, place) for place in zip(key.to_pylist(), salt.to_pylist(), strict=True)], pa.int32())

    urls = keyed.select(part_of("key", "salt").alias("part"), "key", "path", F.lit(None).cast("int").alias("opens"), "row")
    starts = []
    for number, rule in enumerate(rules):
        key = host_key(rule.host)
        first = bisect_right(cuts, (key, -2**63))
        last = bisect_right(cuts, (key[:-1] + "\x02", -2**63)) if key else len(cuts)
        starts += [(part, key, number) for part in range(first, last + 1)]
    opened = (spark.createDataFrame(starts, "part int, key string, opens int")
              .select("part", "key", F.lit("").alias("path"), "opens", F.lit(None).cast(urls.schema["row"].dataType).alias("row")))
    kind = urls.schema["row"].dataType.simpleString()
    judged = (urls.unionByName(opened).repartition(parts, "part").sortWithinPartitions("part", "key", F.col("opens").isNull())
              .mapInArrow(lambda batches: sweep(batches, rules), f"row {kind}, rule string, verdict string"))
    return judged.select("row.*", "rule", F.coalesce("verdict", F.lit(otherwise)).alias("verdict"))
