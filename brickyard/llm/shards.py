"""Even shards that keep linked documents together, by balanced label propagation.

Documents with equal texts are linked.  They start in shards by hash.  In each
round a document moves to the shard where most documents linked to it are, as far
as the shard's quota has room; equal counts are decided by hash, so that small groups
spread over all shards.  The last round moves the groups that found no room as well.
A group larger than a shard sends only a shard's worth.  At last all documents are numbered by shard and group, and the numbers are
cut into equal stretches, so row counts differ by at most one and only groups at
a stretch's end are parted.

Nulls are linked with each other and have no bytes.  Repeated rows each get a place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.config import warehouse_root
from brickyard.llm.common import table
from brickyard.operators.components import cut
from brickyard.operators.surrogate import assign_surrogate_key

SHARDS = 40
ROUNDS = 2
ROOM = 1.25  # a shard's quota between rounds, in even shares
OVERHEAD = 16  # bytes per document besides its text


def share(*parts) -> F.Column:
    """A fixed pseudo-random number from 0 to 1."""
    return F.pmod(F.xxhash64(*parts), F.lit(1_000_003)) / 1_000_003


def propagate(docs: DataFrame, shards: int, quota: float, turn: int, last: bool) -> DataFrame:
    """One round: (id, link, shard) with documents moved towards those they are linked to.

    The ``last`` round does not ask for room: the even cut that follows makes it.
    """
    order = F.struct("count", F.xxhash64("link", "shard"))
    votes = docs.groupBy("link", "shard").count()
    wishes = cut(votes.groupBy("link").agg(F.sum("count").alias("members"),
                                           F.max_by("shard", order).alias("wish"))
                 .where("members > 1"))
    part = F.least(F.lit(1.0), quota / F.col("members"))
    moves = share("id", F.lit(turn)) < part
    if not last:
        flows = votes.join(wishes, "link").where("shard <> wish")
        moving = F.col("count") * part
        arriving = dict(flows.groupBy("wish").agg(F.sum(moving)).collect())
        leaving = dict(flows.groupBy("shard").agg(F.sum(moving)).collect())
        present = dict(docs.groupBy("shard").count().collect())
        open_ = [min(1.0, max(0.0, quota * ROOM - present.get(s, 0) + leaving.get(s, 0.0))
                     / max(arriving.get(s, 0.0), 1.0)) for s in range(shards)]
        allowed = F.element_at(F.array(*map(F.lit, open_)), F.col("wish") + 1)
        moves &= share("link", F.lit(turn)) < allowed
    return cut(docs.join(wishes, "link", "left").select(
        *[c for c in docs.columns if c != "shard"],
        F.when(moves, F.col("wish")).otherwise(F.col("shard")).alias("shard")))


def balanced_shards(docs: DataFrame, shards: int = SHARDS, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row (key, size, text_crc32, shard, slot) per row of ``docs``; slots count from 0."""
    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = cut(docs.select(F.col(key).alias("id"), (F.length(content) + OVERHEAD).cast("long").alias("size"),
                           F.crc32(content).alias("text_crc32"), F.unhex(F.md5(content)).alias("link"))
               .withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")))
    total = rows.count()
    for turn in range(ROUNDS):
        rows = propagate(rows, shards, total / shards, turn, turn == ROUNDS - 1)
    order = assign_surrogate_key(rows, ["shard", "link", "id"], "_n",
                                 checkpoint_root=warehouse_root(docs.sparkSession))
    at = F.col("_n") - 1
    placed = order.withColumn("shard", F.expr(f"cast((_n - 1) * {shards} div {max(total, 1)} as int)"))
    first = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return placed.select(F.col("id").alias(key), "size", "text_crc32", "shard",
                         (at - first).alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards whose row counts differ by at most one."""
    return balanced_shards(table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
