"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.session import ensure_checkpoint_dir


def shuffled_join(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Joins two tables that both grow with the input, so that neither is gathered on the driver to be copied."""
    return left.join(right.hint("merge"), key, how)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, label) for every node in links (src, dst); label is the smallest node of its component.

    Each round every node takes the smallest label among its own and its
    neighbours', and from then on that label's label, so long chains settle in
    few rounds. Labels only ever fall, so the loop ends by itself. Joins read
    checkpointed labels: both of their sides are dealt anew, which lets adaptive
    execution split a node or label with very many rows.
    """
    ensure_checkpoint_dir(links.sparkSession)
    ways = F.explode(F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))))
    edges = links.where("src is not null and dst is not null").select(ways.alias("_way")).select("_way.*").distinct().checkpoint()
    labels = edges.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("_near"))
    labels = labels.select("node", F.least("node", "_near").alias("label")).checkpoint()
    while True:
        near = shuffled_join(edges, labels.withColumnRenamed("node", "dst"), "dst").select(F.col("src").alias("node"), "label")
        nearest = labels.select("node", "label", F.col("label").alias("_old")).unionByName(
            near.withColumn("_old", F.lit(None).cast(labels.schema["label"].dataType)),
        ).groupBy("node").agg(F.min("label").alias("label"), F.max("_old").alias("_old"))
        above = labels.select(F.col("node").alias("label"), F.col("label").alias("_next"))
        jumped = shuffled_join(nearest, above, "label", "left").select(
            "node", F.least("label", F.coalesce("_next", "label")).alias("label"), "_old",
        ).checkpoint()
        labels = jumped.select("node", "label")
        if jumped.where("label <> _old").isEmpty():
            return labels
