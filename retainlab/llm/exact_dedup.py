"""Keep one of several equal texts, by progressive refinement.

Rows are grouped by text length, then by length and a hash of the first characters, and only rows that
still share a group have their whole text hashed. Groups are counted with partial sums, so a text that a
third of all rows hold is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retainlab.llm.shared import numbered, written

HEAD_CHARS = 64


def _length(text: Column) -> Column:
    return F.octet_length(text)


def _head(text: Column) -> Column:
    return F.xxhash64(F.substring(text, 1, HEAD_CHARS))


def _with_content(docs: DataFrame, text_col: str) -> DataFrame:
    """``docs`` with a struct ``_content``: length, hash of the first characters, and the SHA-256 of the
    whole text, which is null where length and first characters already tell the text from all others."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    sizes = docs.select(_length(text).alias("_n"), _head(text).alias("_h"))
    # Both tables of shared groups are written first, so that Spark can broadcast them or split a large group.
    lengths = written(sizes.groupBy("_n").count().where("count > 1").select("_n"), "lengths")
    heads = sizes.join(lengths, "_n", "left_semi").groupBy("_n", "_h").count().where("count > 1").select("_n", "_h", F.lit(True).alias("_shared"))
    heads = written(heads, "heads")
    rows = docs.withColumns({"_n": _length(text), "_h": _head(text)}).join(heads, ["_n", "_h"], "left")
    content = F.struct("_n", "_h", F.when(F.col("_shared"), F.sha2(text, 256)).alias("sha256"))
    return rows.select(*[F.col(f"`{c}`") for c in docs.columns], content.alias("_content"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, with one row for each text: the one with the largest id.

    A null text counts as empty, and a null id as smaller than any other. Of rows with the same id and
    text any one stays.
    """
    rows, (key, text) = numbered(docs, id_col, text_col)
    order = Window.partitionBy("_content").orderBy(F.col(key).desc_nulls_last())
    return _with_content(rows, text).withColumn("_place", F.row_number().over(order)).where("_place = 1").drop("_place", "_content").toDF(*docs.columns)


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id`` (the largest id with the same text),
    ``group_size``, ``kept`` and ``text_sha256``.

    Exactly one row of each group has ``kept``, also where rows repeat with the same id. A null text
    counts as empty. ``keep_id`` is null where every id of the group is.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = _with_content(docs.select(id_col, text_col), text_col).select(
        F.col(id_col).alias("id"), "_content", F.coalesce("_content.sha256", F.sha2(text, 256)).alias("sha"), F.spark_partition_id().alias("part"))
    cells = written(rows.groupBy("id", "_content", "sha", "part").agg(F.count("*").alias("n")), "copies")
    first = F.struct(F.col("id").isNotNull().alias("known"), F.col("id").alias("id"), F.col("part").alias("part"))
    groups = written(cells.groupBy("_content").agg(F.sum("n").alias("group_size"), F.max(first).alias("first")).where("_content.sha256 is not null"), "groups")
    alone = cells.where("_content.sha256 is null").select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "sha")
    shared = (
        cells.where("_content.sha256 is not null").join(groups, "_content")
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n"))))
        .select("id", F.col("first.id").alias("keep_id"), "group_size",
                (F.col("id").eqNullSafe(F.col("first.id")) & (F.col("part") == F.col("first.part")) & (F.col("copy") == 1)).alias("kept"), "sha")
    )
    return alone.unionByName(shared).select(F.col("id").alias(id_col), "keep_id", "group_size", "kept", F.col("sha").alias("text_sha256"))
