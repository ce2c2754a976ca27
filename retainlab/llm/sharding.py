"""Deal a corpus out to shards of nearly equal size through a fixed number of virtual slots.

A record's slot is a hash of its text, so equal texts share a slot, and slots never change. The map from
slots to shards is small, versioned and the only thing that is edited when shards are added or have grown
apart: a slot stays where it is as long as its shard has room. A text whose copies are larger than a whole
shard (one text may hold a third of the corpus) gets a slot of its own, with a negative number. Only such a
slot has several homes, and its records are dealt out among them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retainlab.llm.shared import new_folder, written

SLOTS = 4096
#: Cells per shard in which rows are numbered side by side.
CELLS = 1024


def slot_sizes(records: DataFrame) -> DataFrame:
    """Bytes per slot: at most one row for each slot."""
    return records.groupBy("slot").agg(F.sum("size").alias("bytes"))


def with_own_slots(records: DataFrame, shards: int) -> DataFrame:
    """The records, with a slot of its own for each text that holds more bytes than a shard's fair share.

    There are fewer such texts, and fewer slots that can hold one, than shards.
    """
    fair = (records.agg(F.sum("size")).first()[0] or 0) / shards
    large = [x["slot"] for x in slot_sizes(records).where(F.col("bytes") > fair).collect()]
    if not large:
        return records
    texts = records.where(F.col("slot").isin(large)).groupBy("own_slot").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > fair)
    own = [x["own_slot"] for x in texts.collect()]
    return records.withColumn("slot", F.when(F.col("own_slot").isin(own), F.col("own_slot")).otherwise(F.col("slot"))) if own else records


def edit_map(sizes: DataFrame, shards: int, previous: DataFrame | None = None, slack: float = 0.01) -> DataFrame:
    """The map (slot, part, shard, bytes) that gives each shard nearly the same number of bytes.

    Slots are placed from the largest to the smallest. A slot keeps the shard that ``previous`` gives it
    while that shard holds at most ``1 + slack`` times its fair share; otherwise it goes to the shard with
    the fewest bytes. A single text's own slot of more than a fair share is split into equal parts.
    """
    fair = sizes.agg(F.greatest(F.sum("bytes") / shards, F.lit(1.0)).alias("fair"))
    parts = (
        sizes.crossJoin(F.broadcast(fair))
        .withColumn("parts", F.when((F.col("slot") < 0) & (F.col("bytes") > F.col("fair")), F.ceil(4 * F.col("bytes") / F.col("fair"))).otherwise(1).cast("int"))
        .select("slot", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), (F.col("bytes") / F.col("parts")).cast("long").alias("bytes"), "fair")
    )
    if previous is None:
        parts = parts.withColumn("home", F.lit(-1))
    else:
        old = previous.where(F.col("shard") < shards).select("slot", "part", F.col("shard").alias("home"))
        parts = parts.join(F.broadcast(old), ["slot", "part"], "left").fillna(-1, ["home"])
    return parts.agg(F.max("fair").alias("fair"), F.sort_array(F.collect_list(F.struct("bytes", "slot", "part", "home")), asc=False).alias("todo")).selectExpr(f"""
        inline(aggregate(todo,
            named_struct('loads', array_repeat(0L, {shards}), 'placed', cast(array() as array<struct<slot:bigint,part:int,shard:int,bytes:bigint>>)),
            (s, x) -> transform(array(
                if(x.home >= 0 and s.loads[greatest(x.home, 0)] + x.bytes <= {1 + slack} * fair, x.home, cast(array_position(s.loads, array_min(s.loads)) - 1 as int))),
                shard -> named_struct(
                    'loads', transform(s.loads, (v, i) -> if(i = shard, v + x.bytes, v)),
                    'placed', concat(s.placed, array(named_struct('slot', x.slot, 'part', x.part, 'shard', shard, 'bytes', x.bytes)))))[0],
            s -> s.placed))""")


def save_map(slot_map: DataFrame, folder: str, version: int) -> None:
    """Store one version of the map below ``folder``; an existing version is never overwritten."""
    slot_map.coalesce(1).write.parquet(f"{folder}/version={version}")


def load_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.schema("slot long, part int, shard int, bytes long").parquet(f"{folder}/version={version}")


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", slots: int = SLOTS) -> DataFrame:
    """Id, size (UTF-8 bytes plus 1), CRC-32 and slot of every row, and the slot that its text would have to
    itself, written once. A null text is empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return written(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(slots)).cast("long").alias("slot"),
        (-1 - F.xxhash64(text).bitwiseAND(F.lit(2**63 - 1))).alias("own_slot"), F.pmod(F.monotonically_increasing_id(), F.lit(CELLS)).cast("int").alias("cell"),
    ), "records")


def place(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Every record with its shard and its place within the shard, counted from 0 without gaps.

    Places are dealt out in cells of consecutive places, so no task holds a whole shard.
    """
    homes = slot_map.groupBy("slot").agg(F.transform(F.sort_array(F.collect_list(F.struct("part", "shard"))), lambda x: x["shard"]).alias("homes"))
    dealt = records.join(F.broadcast(homes), "slot").withColumn("shard", F.expr("homes[cast(pmod(cell, size(homes)) as int)]")).drop("homes")
    counts = dealt.groupBy("shard", "cell").agg(F.count("*").alias("n"))
    before = counts.select("shard", "cell", (F.sum("n").over(Window.partitionBy("shard").orderBy("cell")) - F.col("n")).alias("before"))
    number = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("id", "text_crc32", "size"))
    return dealt.withColumn("number", number).join(F.broadcast(before), ["shard", "cell"]).withColumn("place", F.col("before") + F.col("number") - 1)


def shard_by_bytes(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text", slots: int = SLOTS) -> DataFrame:
    """One row per row of ``docs``: its id, size, ``text_crc32``, shard, and place in the shard (``slot``).

    Shards hold nearly equal numbers of bytes, and equal texts share a shard unless they alone are larger
    than one. A null text has no bytes. The map is stored as version 1 in the shared folder. The column
    ``law`` names what is balanced; ``grown_shard`` is null, since it only has a meaning where ids alone
    decide.
    """
    spark = docs.sparkSession
    records = with_own_slots(measure(docs, id_col, text_col, slots), shards)
    folder = new_folder(spark, "slot-map")
    save_map(edit_map(slot_sizes(records), shards), folder, 1)
    return place(records, load_map(spark, folder, 1)).select(
        F.col("id").alias(id_col), "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
        F.col("place").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )
