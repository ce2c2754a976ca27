"""Tables written to the cluster's shared folder, to cut lineage between the steps of a job."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainlab.session import checkpoint_dir

#: A key counts as hot if more than one row in so many has it.
HOT_KEYS = 10_000


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a new folder for one run, under the folder that ``spark.checkpoint.dir`` names."""
    return f"{checkpoint_dir(spark)}/llm/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet and read back: later steps neither repeat its work nor depend on
    the executors that did it."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, *cols: str) -> tuple[DataFrame, list[str]]:
    """``df`` with its columns named by number, so that columns added to it clash with none, and the new names
    of ``cols``. ``toDF(*df.columns)`` gives the old names back."""
    return df.toDF(*[f"c{i}" for i in range(len(df.columns))]), [f"c{df.columns.index(c)}" for c in cols]


def join_counted(rows: DataFrame, keys: DataFrame, on: list[str], count: str) -> DataFrame:
    """``rows`` that have one of the ``keys``, with the other columns of ``keys``, however many rows share a key.

    ``keys`` has each key once, and in ``count`` how many rows have it. Keys of more than one row in HOT_KEYS are
    broadcast: there are fewer than HOT_KEYS of them at any size. Their rows are then dealt over all tasks,
    and only the other rows meet their key in one task.
    """
    values = [c for c in keys.columns if c not in on]
    keys = written(keys, "keys").select(*on, F.struct(*values).alias("_value"))
    total = keys.agg(F.sum(f"_value.{count}")).collect()[0][0] or 0
    hot = F.col(f"_value.{count}") > total / HOT_KEYS
    marked = rows.join(F.broadcast(keys.where(hot).withColumnRenamed("_value", "_hot")), on, "left")
    # An odd number for rows of a hot key, so that they meet none of the others; copies differ by their task.
    deal = F.when(F.col("_hot").isNotNull(), F.xxhash64(*rows.columns, F.spark_partition_id()).bitwiseOR(F.lit(1))).otherwise(F.lit(0))
    # Always 0, but no literal: the optimizer would drop it from the join's keys and deal rows by ``on`` alone.
    others = keys.where(~hot).withColumn("_deal", (F.col(f"_value.{count}") < 0).cast("long"))
    met = marked.withColumn("_deal", deal).join(others, [*on, "_deal"], "left")
    found = met.withColumn("_value", F.coalesce("_hot", "_value")).where(F.col("_value").isNotNull())
    return found.select(*rows.columns, *[F.col(f"_value.{c}").alias(c) for c in values])
