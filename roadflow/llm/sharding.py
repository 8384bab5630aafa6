"""Balanced shards through fixed virtual slots.

Records are hashed into a fixed number of slots. The bytes of each slot are summed, and a
small versioned table maps slots to shards. Rebalancing edits that table -- it moves a few
slots from full to empty shards and writes the next version -- and never rehashes records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadflow.llm.common import saved, text_of
from roadflow.session import path_exists, run_folder

SLOTS = 4096
MAP_SCHEMA = "virtual_slot int, shard int"


def edited_map(slot_bytes: dict[int, int], shard_of: list[int], shards: int) -> list[int]:
    """``shard_of`` with slots moved until no single move brings two shards closer.

    Works on the fixed number of slots only. Each step moves one slot from the fullest to the
    emptiest shard: the one that comes closest to closing half their gap.
    """
    new = list(shard_of)
    load = [0] * shards
    members: list[dict[int, int]] = [{} for _ in range(shards)]
    for slot, size in slot_bytes.items():
        load[new[slot]] += size
        members[new[slot]][slot] = size
    while True:
        full, empty = max(range(shards), key=load.__getitem__), min(range(shards), key=load.__getitem__)
        gap = load[full] - load[empty]
        movable = [(abs(size - gap / 2), slot) for slot, size in members[full].items() if 0 < size < gap]
        if not movable:
            return new
        slot = min(movable)[1]
        size = members[full].pop(slot)
        members[empty][slot] = size
        load[full] -= size
        load[empty] += size
        new[slot] = empty


def write_map(spark: SparkSession, folder: str, version: int, shard_of: list[int]) -> None:
    table = spark.createDataFrame(list(enumerate(shard_of)), MAP_SCHEMA)
    table.coalesce(1).write.parquet(f"{folder}/version={version}")


def read_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.schema(MAP_SCHEMA).parquet(f"{folder}/version={version}")


def newest_map(spark: SparkSession, folder: str, shards: int) -> tuple[int, list[int]]:
    """The newest version of the map and its shards by slot; version 1, which deals slots in turn, if there is none.

    Slots of shards that are no longer wanted are dealt anew.
    """
    if not path_exists(spark, folder):
        dealt = [slot % shards for slot in range(SLOTS)]
        write_map(spark, folder, 1, dealt)
        return 1, dealt
    version = spark.read.parquet(folder).select(F.max("version")).first()[0]
    known = dict(map(tuple, read_map(spark, folder, version).collect()))
    return version, [known[slot] if known[slot] < shards else slot % shards for slot in range(SLOTS)]


def shard_documents(docs: DataFrame, shards: int = 16, map_folder: str | None = None, lanes: int = 16,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal bytes.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard, virtual_slot,
    map_version``. ``size`` is the text's UTF-8 bytes plus 1 (null text: 1), ``slot`` the row's
    place in its shard, counted from 0 without gaps, and ``law`` is ``bytes``. Equal texts share
    a virtual slot and so a shard, unless their group alone outweighs a whole shard: such a
    group is spread by id. ``grown_shard`` is null, as it belongs to another law.

    The newest version of the map in ``map_folder`` is edited for balance and written as the next
    one, so that most records stay where they are. By default the folder is a new one beside the
    checkpoints, and version 1 deals slots in turn.
    """
    spark = docs.sparkSession
    folder = map_folder or run_folder(spark, "shard-map")
    rows = saved(docs.select(F.col(id_col).alias("doc_id"),
                             (F.octet_length(text_of(text_col)) + F.lit(1)).cast("long").alias("size"),
                             F.crc32(text_of(text_col)).alias("text_crc32"),
                             F.xxhash64(text_of(text_col)).alias("text_hash")))
    # fewer groups than shards can each outweigh a shard, so this table is tiny
    heavy = (rows.groupBy("text_hash").agg(F.sum("size").alias("bytes"))
             .where(F.col("bytes") > 1 / shards * rows.select(F.sum("size")).scalar())
             .select("text_hash", F.lit(True).alias("heavy")))
    routed = (rows.join(F.broadcast(heavy), "text_hash", "left")
              .withColumn("virtual_slot", F.pmod(F.when(F.col("heavy"), F.xxhash64("text_hash", "doc_id"))
                                                 .otherwise(F.col("text_hash")), F.lit(SLOTS)).cast("int"))
              .withColumn("lane", F.pmod(F.xxhash64("doc_id"), F.lit(lanes)).cast("int")))
    counts = saved(routed.groupBy("virtual_slot", "lane").agg(F.count("*").alias("n"), F.sum("size").alias("bytes")))
    slot_bytes = {r[0]: r[1] for r in counts.groupBy("virtual_slot").agg(F.sum("bytes")).collect()}
    version, shard_of = newest_map(spark, folder, shards)
    write_map(spark, folder, version + 1, edited_map(slot_bytes, shard_of, shards))
    placed = counts.join(read_map(spark, folder, version + 1), "virtual_slot")
    along = Window.partitionBy("shard").orderBy("virtual_slot", "lane").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.select("virtual_slot", "lane", "shard", F.coalesce(F.sum("n").over(along), F.lit(0)).alias("before"))
    in_lane = Window.partitionBy("virtual_slot", "lane").orderBy("doc_id")
    return (routed.withColumn("place", F.row_number().over(in_lane) - 1)
            .join(starts, ["virtual_slot", "lane"])
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("before") + F.col("place")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
                    "virtual_slot", F.lit(version + 1).alias("map_version")))
