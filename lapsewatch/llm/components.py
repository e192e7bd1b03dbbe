"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.frames import stored


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``label`` (the smallest id reachable) of every id in ``links`` (a, b).

    In each round every id merges into the smallest id among itself and its neighbours,
    and links between merged ids go on to the next round, so few rounds suffice and no
    component is ever gathered in one place.
    """
    edges = stored(links.where("a <> b").select("a", "b").distinct())
    ids = edges.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    labels = ids.withColumn("label", F.col("id"))
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        merge = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("into")))
        to_a, to_b = merge.toDF("a", "into_a"), merge.toDF("b", "into_b")
        labels = labels.join(merge, labels["label"] == merge["a"], "left").select("id", F.coalesce("into", "label").alias("label"))
        edges = stored(edges.join(to_a, "a").join(to_b, "b").where("into_a <> into_b").select(F.col("into_a").alias("a"), F.col("into_b").alias("b")).distinct())
    return stored(labels)
