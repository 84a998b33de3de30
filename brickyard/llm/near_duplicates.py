"""Near-duplicate documents by SetSketch registers.

A document is the set of its distinct word shingles.  Equal sets are grouped
first and one of them stands for the rest.  Each set is summarised by registers:
the minimum of a random value over the set, truncated to exponentially spaced
steps.  The registers of a union are the larger ones of the parts, and two sets
agree in a register about as often as they overlap.  Sets that agree in a band of
registers are candidates; a maximum-likelihood estimate from all registers
dismisses clearly different ones, and the full sets decide the others.

Each document is first compared with one centre of its buckets.  While it is outside
a bucket's main component, it is compared with other members of that, one per bucket
and round.  Then only members still outside are compared with the others of the
bucket: in small buckets with all, in large ones with those that differ from the
main component's common shingles in the same places, as two sets must that are more
alike than their distances from these allow.  So a large group of near copies costs
its size and not its square, and no link across components is left out.

Nulls and texts without words have empty sets and are linked with nothing.
Repeated rows of an id count as one document each in the result and link through
their common id.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brickyard.llm.common import mix, shingle_hashes, spaced_words, table
from brickyard.llm.pieces import blocks
from brickyard.operators.components import components, scratch, stored

REGISTERS = 128
BAND = 4  # registers per band: a pair at 0.8 escapes all 32 bands with probability 5e-8
BASE = 1.001  # ratio of neighbouring steps
SCALE = 20.0
ROUNDS = 2  # comparisons with centres before all pairs across components
SMALL = 50  # members of a bucket that are compared without a look at their differences
VOTERS = 31  # members of a component that choose its common shingles
FEW_IDS = 4_000_000  # ids that are sent to every executor, so that texts need not be shuffled
BLOCK_CHARS = 300_000  # texts sketched together
SLACK = 0.2  # estimates this far below the threshold are dismissed: five standard errors
SEEDS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """SetSketch registers, a row per non-empty set of 64-bit hashes.

    A register is 1 - log_b(x), rounded down, of the set's smallest exponential
    variate x; truncating after the minimum gives the same value.
    """
    hashes = np.concatenate(sets)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    low = np.empty((len(sets), REGISTERS))
    for i, seed in enumerate(SEEDS):
        mixed = hashes ^ seed
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        low[:, i] = np.minimum.reduceat(mixed, starts)
    variate = -np.log1p(-(low + 1.0) / 2.0 ** 64.001) / SCALE
    return np.clip(np.floor(1 - np.log(variate) / np.log(BASE)), 0, 65535).astype("<u2")


def estimate(left: np.ndarray, right: np.ndarray, n_left: np.ndarray,
             n_right: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of pairs, from registers and set sizes."""
    above, below = (left > right).sum(1)[:, None], (left < right).sum(1)[:, None]
    u = (n_left / (n_left + n_right))[:, None]
    v = 1 - u
    grid = np.linspace(0, 1, 101)[None, :] * np.minimum(u / v, v / u)

    def exceeds(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE), 1e-9, 1)

    more, less = exceeds(u - v * grid), exceeds(v - u * grid)
    same = np.clip(1 - more - less, 1e-9, 1)
    likelihood = (above * np.log(more) + below * np.log(less)
                  + (left.shape[1] - above - below) * np.log(same))
    return grid[np.arange(len(grid)), likelihood.argmax(1)]


def profiles(docs: DataFrame, width: int,
             words: Callable[[str | None], list[bytes]]) -> DataFrame:
    """(id, n, content, sketch) per row of ``docs`` (id, text); content and sketch are null without words."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for a, b in blocks(texts, BLOCK_CHARS):
                sets = [shingle_hashes(words(t), width) for t in texts[a:b]]
                sketches = iter(registers(full) if (full := [s for s in sets if len(s)]) else ())
                yield pd.DataFrame({
                    "id": batch["id"].iloc[a:b].to_numpy(), "n": [len(s) for s in sets],
                    "content": [hashlib.md5(s.tobytes()).digest() if len(s) else None for s in sets],
                    "sketch": [next(sketches).tobytes() if len(s) else None for s in sets]})

    return docs.mapInPandas(run, "id long, n long, content binary, sketch binary")


def shingle_sets(docs: DataFrame, ids: DataFrame, width: int,
                 words: Callable[[str | None], list[bytes]], folder: str) -> DataFrame:
    """(id, grams) per row of ``docs`` (id, text) whose id is in ``ids``; stored below ``folder``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for a, b in blocks(texts, BLOCK_CHARS):
                yield pd.DataFrame({"id": batch["id"].iloc[a:b].to_numpy(), "grams": [
                    shingle_hashes(words(t), width).view(np.int64) for t in texts[a:b]]})

    ids = stored(ids.distinct(), folder)
    wanted = docs.join(F.broadcast(ids) if ids.count() <= FEW_IDS else ids, "id", "left_semi")
    return stored(wanted.mapInPandas(run, "id long, grams array<long>"), folder)


def confirmed(pairs: DataFrame, sketches: DataFrame, texts: DataFrame, percent: int, width: int,
              words: Callable[[str | None], list[bytes]], folder: str) -> DataFrame:
    """Those ``pairs`` (a, b) whose full sets reach the similarity; what is stored goes below ``folder``."""

    @F.pandas_udf("double")
    def similarity(a: pd.Series, b: pd.Series, n_a: pd.Series, n_b: pd.Series) -> pd.Series:
        if not len(a):
            return pd.Series([], dtype=float)
        left, right = (np.frombuffer(b"".join(s), "<u2").reshape(-1, REGISTERS) for s in (a, b))
        return pd.Series(estimate(left, right, n_a.to_numpy(float), n_b.to_numpy(float)))

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(*[F.col(c).alias(name if c == "id" else f"{c}_{name}") for c in df.columns])

    sized = sketches.select("id", "n", "sketch")
    likely = stored(pairs.join(side(sized, "a"), "a").join(side(sized, "b"), "b")
                    .where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
                    .where(similarity("sketch_a", "sketch_b", "n_a", "n_b") >= percent / 100 - SLACK)
                    .select("a", "b", "n_a", "n_b"), folder)
    needed = likely.select(F.explode(F.array("a", "b")).alias("id"))
    sets = shingle_sets(texts, needed, width, words, folder)
    shared = F.size(F.array_intersect("grams_a", "grams_b"))
    return (likely.join(side(sets, "a"), "a").join(side(sets, "b"), "b")
            .where(shared * 100 >= (F.col("n_a") + F.col("n_b") - shared) * percent)
            .select("a", "b"))


def outside_main(members: DataFrame, turn: int = 0) -> DataFrame:
    """Members outside their bucket's largest component, with that and one of its ids as centre.

    The centre is the smallest id at first and a random one in later turns.
    """
    order = F.xxhash64("id", "bucket", F.lit(turn)) if turn else F.col("id")
    main = (members.groupBy("bucket", "component")
            .agg(F.count("*").alias("n"), F.min_by("id", order).alias("centre"))
            .groupBy("bucket").agg(F.max_by(F.struct(F.col("component").alias("main"), "centre"),
                                            F.struct("n", -F.col("component"))).alias("m"),
                                   F.count("*").alias("parts"))
            .where("parts > 1").select("bucket", "m.*"))
    return members.join(main, "bucket").where("component <> main")


def common_shingles(inside: DataFrame, sets: DataFrame) -> DataFrame:
    """(family, common) per family of ``inside`` (family, id): shingles that most of some members hold."""
    place = F.row_number().over(Window.partitionBy("family").orderBy(F.xxhash64("id")))
    voters = inside.withColumn("place", place).where(F.col("place") <= VOTERS)
    return (voters.join(sets, "id").select("family", "place", F.explode("grams").alias("gram"))
            .groupBy("family", "gram").agg(F.count("*").alias("votes"))
            .join(voters.groupBy("family").agg(F.count("*").alias("voters")), "family")
            .where("votes * 2 > voters").groupBy("family").agg(F.collect_list("gram").alias("common")))


def alike_in_differences(outside: DataFrame, groups: DataFrame, texts: DataFrame, percent: int, width: int,
                         words: Callable[[str | None], list[bytes]], folder: str) -> DataFrame:
    """Pairs (a, b) that link all that is linked among ``outside`` (family, id, component) and their families.

    A family is a component of ``groups`` (id, component).  Let a set lack l of any c common shingles and
    add m others, and let far = 200 l + 2 percent m - (100 - percent) c.  Two sets reach the similarity just when
    2 (100 + percent) times the number of differences they share is at least the sum of their far.
    So those that need no shared difference are linked with the set that is least far, and others
    are found by a shared difference, the rarest first, after which enough others are left.
    """
    weight = 2 * (100 + percent)
    inside = (groups.join(outside.select(F.col("family").alias("component")).distinct(), "component")
              .select(F.col("component").alias("family"), "id", "component"))
    attached = stored(outside.unionByName(inside), folder)
    sets = shingle_sets(texts, attached.select("id"), width, words, folder)
    common = stored(common_shingles(attached.where("component = family").select("family", "id"), sets), folder)
    base = F.coalesce("common", F.array().cast("array<long>"))
    items = stored(attached.join(sets, "id").join(common, "family", "left")
                   .select("family", "id", "component", F.size(base).alias("base"),
                           F.array_except(base, "grams").alias("lacks"), F.array_except("grams", base).alias("adds"))
                   .select(F.monotonically_increasing_id().alias("item"), "family", "id", "component",
                           (200 * F.size("lacks") + 2 * percent * F.size("adds")
                            - (100 - percent) * F.col("base")).alias("far"),
                           F.concat("lacks", "adds").alias("parts")), folder)
    nearest = stored(items.groupBy("family").agg(
        F.min(F.struct("far", F.col("id").alias("b"), F.col("component").alias("component_b"))).alias("near"),
        F.min(F.when(F.col("component") != F.col("family"), F.col("far"))).alias("least_outside"))
        .select("family", "near.*", "least_outside").withColumnRenamed("far", "least"), folder)
    ranged = items.join(nearest, "family")
    central = (ranged.where("far + least <= 0 and component <> component_b")
               .select(F.col("id").alias("a"), "b"))
    # The partner of a family's member is outside.
    needs = F.greatest(F.lit(1), F.ceil((F.col("far") + F.when(F.col("component") == F.col("family"), F.col("least_outside"))
                                         .otherwise(F.col("least"))) / weight))
    parts = stored(ranged.withColumn("needs", needs).where(F.size("parts") >= F.col("needs"))
                   .select("family", "item", "id", "component", "far", "needs", F.explode("parts").alias("part")), folder)
    shared = (parts.groupBy("family", "part")
              .agg(F.count("*").alias("held"), F.min("component").alias("low"), F.max("component").alias("high"))
              .where("low < high").select("family", "part", "held"))
    rest = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("held"), "part"))
    keys = stored(parts.join(shared, ["family", "part"]).withColumn("rest", rest).where("rest >= needs")
                  .select("family", "part", "id", "component", "far", "rest"), folder)
    left = keys.where("component <> family").select("family", "part", F.col("id").alias("a"), F.col("component").alias("component_a"),
                                                    F.col("far").alias("far_a"), F.col("rest").alias("rest_a"))
    found = (left.join(keys.withColumnRenamed("id", "b"), ["family", "part"])
             .where("component_a <> component and (component = family or a < b)")
             .where(F.least("rest_a", "rest") * weight >= F.col("far_a") + F.col("far")))
    return found.select("a", "b").unionByName(central)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5,
                    percent: int = 80,
                    words: Callable[[str | None], list[bytes]] = spaced_words) -> DataFrame:
    """One row (key, n_shingles, component_id, kept) per row of ``docs``; ``key`` is an integer.

    Documents are linked when their sets of ``width``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100.  ``component_id`` is the
    smallest key reachable by links.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    with scratch(spark) as folder:
        with scratch(spark) as sketched:
            every = stored(profiles(texts, width, words), sketched)
            found = stored(every.drop("sketch"), folder)
            # One id stands for each distinct set; ids are what later joins use.
            sets = stored(every.where("content is not null").groupBy("content")
                          .agg(F.min_by(F.struct("id", "n", "sketch"), "id").alias("s")).select("content", "s.*"), folder)
        bands = F.array(*[F.xxhash64(F.lit(i), F.substring("sketch", 1 + 2 * BAND * i, 2 * BAND))
                          for i in range(REGISTERS // BAND)])
        placed = sets.select("id", F.explode(bands).alias("bucket"))
        shared = placed.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
        members = stored(placed.join(shared.select("bucket"), "bucket")
                         .select("bucket", "id", F.col("id").alias("component")), folder)
        links = sets.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0)
        for turn in range(ROUNDS):
            chosen = outside_main(members, turn).groupBy(F.col("id").alias("a"), F.col("centre").alias("b")).count()
            if turn == 0:  # one pair per document: with the centre that most of its bands agree on
                chosen = chosen.groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b"))
            chosen = chosen.select("a", "b")
            links = stored(links.unionByName(confirmed(chosen, sets, texts, percent, width, words, folder)), folder)
            groups = components(links, folder).withColumnRenamed("component", "found")
            members = stored(members.join(groups, "id", "left")
                             .select("bucket", "id", F.coalesce("found", "id").alias("component")), folder)
        outside = stored(outside_main(members).select("bucket", "id", "component", F.col("main").alias("family")), folder)
        large = stored(members.groupBy("bucket").agg(F.count("*").alias("members"))
                       .where(F.col("members") > SMALL).select("bucket"), folder)
        near = (outside.join(large, "bucket", "left_anti")
                .select("bucket", F.col("id").alias("a"), "family", F.col("component").alias("component_a"))
                .join(members.withColumnRenamed("id", "b"), "bucket")
                .where("component_a <> component and (component = family or a < b)").select("a", "b"))
        far = alike_in_differences(
            outside.join(large, "bucket", "left_semi").select("family", "id", "component").distinct(),
            members.select("id", "component").distinct(), texts, percent, width, words, folder)
        across = (near.unionByName(far)
                  .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
        more = confirmed(across, sets, texts, percent, width, words, folder)
        # Copies join their set's representative; an id with several rows joins their sets.
        copies = (found.join(sets.select("content", F.col("id").alias("b")), "content")
                  .where("id <> b").select(F.col("id").alias("a"), "b"))
        classes = components(links.unionByName(more).unionByName(copies), folder)
        component = F.coalesce("component", "id")
        return stored(found.join(classes, "id", "left")
                      .select(F.col("id").alias(key), F.col("n").alias("n_shingles"),
                              component.alias("component_id"), (F.col("id") == component).alias("kept")))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-equal documents by two-word shingles."""
    return near_duplicates(table(spark, folder, "documents"), width=2)


def one_per_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without those that a near-equal one with a smaller id stands for."""
    dropped = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
