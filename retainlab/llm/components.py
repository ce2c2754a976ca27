"""Connected components of a graph whose links are rows of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainlab.llm.shared import written


def components(links: DataFrame) -> DataFrame:
    """(node, label) for every node of the links (a, b): the label is the smallest node of its component.

    In each round every node takes the smallest label among its neighbours and then that label's own
    label, which halves the distances. Rounds are written out, and only the number of changed labels
    comes back. Repeated links and links from a node to itself do no harm.
    """
    both = written(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select("node", F.least("node", "near").alias("label")), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("near"))
        seen = labels.join(near, labels["node"] == near["a"]).select("node", F.col("label").alias("was"), F.least("label", "near").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("further"))
        found = written(seen.join(jump, "label").select("node", "was", F.least("label", "further").alias("label")), "labels")
        labels = found.select("node", "label")
        if found.where("was != label").isEmpty():
            return labels
