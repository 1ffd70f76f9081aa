"""Connected components of links between keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Label every key in ``links`` (a, b) with the smallest key that it is linked to, over any steps.

    Returns (key, label). Each pass takes the least label among a key's links and
    then that label's own label, so chains shorten by more than half; passes are
    checkpointed and stop when no label changes. Keys are joined and aggregated,
    never gathered or broadcast, however many links one of them has.
    """
    both = links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("key")).agg(F.least(F.first("a"), F.min("b")).alias("label")).checkpoint()
    while True:
        near = (both.hint("merge").join(labels.select(F.col("key").alias("b"), "label"), "b")
                .groupBy(F.col("a").alias("key")).agg(F.min("label").alias("near")))
        closer = labels.hint("merge").join(near, "key").select("key", F.col("label").alias("old"), F.least("label", "near").alias("mid"))
        jump = labels.select(F.col("key").alias("mid"), F.col("label").alias("far"))
        step = closer.hint("merge").join(jump, "mid").select("key", "old", F.least("mid", "far").alias("label")).checkpoint()
        labels = step.select("key", "label")
        if step.where("label != old").isEmpty():
            return labels
