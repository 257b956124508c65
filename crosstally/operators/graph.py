"""Connected components of links between nodes, or between nodes and what they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally.session import materialize, run_folder


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component_id`` (smallest node reachable) for every node of a link.

    ``links`` has the columns ``a`` and ``b`` of one type. In each round every node
    merges into its neighbour of least hash, and links between merged nodes are
    joined up. Hashing anew each round shrinks any shape of graph, chains
    included, by a constant share, so the rounds grow with the logarithm of its
    size. Each round is written to the shared folder and read back.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "links")
    links = materialize(
        links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
        f"{folder}/links-0")
    labels, k = None, 0
    while not links.isEmpty():
        k += 1
        both = links.union(links.select("b", "a"))
        order = lambda c: F.struct(F.xxhash64(F.lit(k), c).alias("h"), F.col(c).alias("to"))
        parents = materialize(
            both.groupBy("a").agg(F.min(order("b")).alias("near"))
            .select(F.col("a").alias("node"), F.least(order("a").alias("own"), "near").getField("to").alias("parent")),
            f"{folder}/parents-{k}")
        up = lambda c: parents.select(F.col("node").alias(c), F.col("parent").alias(f"{c}_up"))
        links = materialize(
            links.join(up("a"), "a").join(up("b"), "b").where("a_up <> b_up")
            .select(F.least("a_up", "b_up").alias("a"), F.greatest("a_up", "b_up").alias("b")).distinct(),
            f"{folder}/links-{k}")
        if labels is None:
            labels = parents.withColumnRenamed("parent", "label")
        else:
            labels = materialize(
                labels.join(up("label"), "label", "left").select("node", F.coalesce("label_up", "label").alias("label")),
                f"{folder}/labels-{k}")
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component_id"))
    least = labels.groupBy("label").agg(F.min("node").alias("component_id"))
    return labels.join(least, "label").select("node", "component_id")


def joined_by_keys(nodes: DataFrame, keys: DataFrame) -> DataFrame:
    """Label every text ``node`` with the smallest node it is joined to through shared keys.

    ``nodes`` has each node once; ``keys`` has ``node`` and ``key``, a text. Keys take part as nodes of their
    own, marked so that they sort last. So a key that very many nodes share adds
    one link for each, and no pairs. A node without keys is labelled with itself.
    """
    own, shared = F.concat(F.lit("0"), "node"), F.concat(F.lit("1"), "key")
    found = components(keys.where("key is not null").select(own.alias("a"), shared.alias("b"))).where("node like '0%'")
    found = found.select(F.substring("node", 2, 1 << 30).alias("node"), F.substring("component_id", 2, 1 << 30).alias("label"))
    return nodes.join(found, "node", "left").select("node", F.coalesce("label", "node").alias("label"))
