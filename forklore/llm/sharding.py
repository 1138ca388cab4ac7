"""Deal documents into shards through a fixed number of virtual slots.

A document's id decides its slot for good. A small versioned map says which shard
owns each slot, so rebalancing edits the map and moves whole slots; documents are
never dealt anew. The map is chosen on the bytes that each slot holds. Stored at a path,
it lasts from run to run, with one folder for each version.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forklore.session import stored_table, written_table

#: Enough that one slot is a small part of a shard; also the length of the map.
SLOTS = 8192


def virtual_slot(key: Column, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_sizes(docs: DataFrame) -> DataFrame:
    """Documents and bytes of each slot that has any; `docs` has vslot and size."""
    return docs.groupBy("vslot").agg(F.count("*").alias("n_docs"), F.sum("size").alias("n_bytes"))


def assign_slots(sizes: DataFrame, shards: int, version: int = 1) -> DataFrame:
    """A map: vslot, shard, version, n_docs, n_bytes. Slots whose `shard` in `sizes` is set keep it.
    The others (all, without such a column) are placed from the largest on, each into the
    shard with the fewest bytes so far. One row holds all slots, a fixed number."""
    owner = F.col("shard").cast("int") if "shard" in sizes.columns else F.lit(None).cast("int")
    largest_first = F.sort_array(F.collect_list(F.struct("n_bytes", "vslot", "n_docs", owner.alias("shard"))), asc=False)

    def total(slots: Column) -> Column:
        return F.aggregate(slots, F.lit(0).cast("long"), lambda n, slot: n + slot.n_bytes)

    def step(state: Column, slot: Column) -> Column:
        least = F.array_position(state.loads, F.array_min(state.loads)).cast("int") - 1
        loads = F.transform(state.loads, lambda load, k: F.when(k == least, load + slot.n_bytes).otherwise(load))
        return F.struct(loads.alias("loads"), F.concat(state.owners, F.array(least)).alias("owners"))

    kept, free = F.filter("slots", lambda x: x.shard.isNotNull()), F.filter("slots", lambda x: x.shard.isNull())
    loads = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda k: total(F.filter("kept", lambda x: x.shard == k)))
    first = F.struct(F.col("loads"), F.array().cast("array<int>").alias("owners"))
    placed = F.zip_with("free", F.aggregate("free", first, step, lambda s: s.owners), lambda slot, k: slot.withField("shard", k))
    return (sizes.agg(largest_first.alias("slots")).select(kept.alias("kept"), free.alias("free"))
            .select("kept", "free", loads.alias("loads")).select(F.explode(F.concat("kept", placed)).alias("x"))
            .select("x.vslot", "x.shard", F.lit(version).alias("version"), "x.n_docs", "x.n_bytes"))


def add_shard(slot_map: DataFrame, shards: int) -> DataFrame:
    """The next version of `slot_map` with shard number `shards` added. Every old shard gives
    up its last slots until it is down to the new mean; nothing else moves."""
    loads = Window.partitionBy("shard").orderBy(F.desc("n_bytes"), "vslot")
    total = Window.partitionBy()  # the map has a fixed number of rows
    mean = F.sum("n_bytes").over(total) / (shards + 1)
    return slot_map.select(
        "vslot", F.when(F.sum("n_bytes").over(loads) > mean, F.lit(shards)).otherwise(F.col("shard")).alias("shard"),
        (F.col("version") + 1).alias("version"), "n_docs", "n_bytes")


def rebalance(slot_map: DataFrame, shards: int, version: int) -> DataFrame:
    """`slot_map` as a new `version` with nearly equal bytes in `shards` shards, which may be more or
    fewer than before. Shards that are over the new mean, or gone, give up slots, and only
    these move."""
    loads = Window.partitionBy("shard").orderBy(F.desc("n_bytes"), "vslot")
    mean = F.sum("n_bytes").over(Window.partitionBy()) / shards  # the map has a fixed number of rows
    stays = (F.col("shard") < shards) & (F.sum("n_bytes").over(loads.rowsBetween(Window.unboundedPreceding, 0)) <= mean)
    return assign_slots(slot_map.withColumn("shard", F.when(stays, F.col("shard"))), shards, version)


def stored_map(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest version of the map at `path`, None when there is none yet."""
    try:
        versions = spark.read.parquet(f"{path.rstrip('/')}/map-*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    newest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == newest).select("vslot", "shard", "version", "n_docs", "n_bytes")


def current_map(sizes: DataFrame, shards: int, path: str, balance: bool = False) -> DataFrame:
    """The map at `path` for slots of the given `sizes`. The first call writes it. Later ones write
    a new version only when the number of shards has changed, or to `balance` the bytes
    of a corpus that has grown; otherwise every slot stays where it is. Added shards only
    take slots from the others. Of two writers of one version the second fails."""
    spark = sizes.sparkSession
    every = spark.range(SLOTS).select(F.col("id").cast("int").alias("vslot")).join(sizes, "vslot", "left").na.fill(0, ["n_docs", "n_bytes"])
    known = stored_map(spark, path)
    if known is None:
        edited, version = assign_slots(every, shards), 1
    else:
        version, before = known.agg(F.max("version"), F.max("shard") + 1).first()
        if before == shards and not balance:
            return known
        edited = every.join(known.select("vslot", "shard", "version"), "vslot")
        if before < shards and not balance:
            for new in range(before, shards):
                edited, version = add_shard(edited, new), version + 1
        else:
            version += 1
            edited = rebalance(edited, shards, version)
    return written_table(edited.coalesce(1), f"{path.rstrip('/')}/map-{version}")


def shard(docs: DataFrame, shards: int, map_path: str | None = None, balance: bool = False) -> DataFrame:
    """Deal `docs` (doc_id, text) into `shards` shards of nearly equal bytes: doc_id, size,
    text_crc32, law, shard, slot (its place within the shard), grown_shard, vslot, version.

    With a `map_path` the map there decides, see current_map(); without one it is made for this
    run. A null text has no bytes. Null ids share a slot. Rows with equal ids stay together
    as separate documents. An empty table gives an empty result."""
    data = F.encode(F.coalesce(F.col("text").cast("string"), F.lit("")), "UTF-8")
    sized = docs.select("doc_id", (F.octet_length(data) + 1).cast("long").alias("size"),
                        F.crc32(data).alias("text_crc32"), virtual_slot(F.col("doc_id")).alias("vslot"))
    rows = stored_table(sized, "document-sizes")
    sizes = slot_sizes(rows)
    slot_map = current_map(sizes, shards, map_path, balance) if map_path else stored_table(assign_slots(sizes, shards), "slot-map")
    first = F.sum("n_docs").over(Window.partitionBy("shard").orderBy("vslot")) - F.col("n_docs")
    owners = slot_map.drop("n_docs", "n_bytes").join(sizes, "vslot").select("vslot", "shard", "version", first.alias("first"))
    place = F.row_number().over(Window.partitionBy("vslot").orderBy("doc_id", "text_crc32", "size"))
    return (rows.withColumn("place", place).join(F.broadcast(owners), "vslot")
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("first") + F.col("place") - 1).cast("long").alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard"), "vslot", "version"))


def sharded_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Deal all documents below `root` into 16 shards."""
    return shard(spark.read.parquet(f"{root}/documents.parquet"), 16)
