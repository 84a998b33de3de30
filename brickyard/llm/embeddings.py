"""Near-equal vectors by counted collisions of random projections.

Vectors of one label are projected on many random directions and cut into windows
with random borders.  Groups of directions form a table; vectors whose windows
agree in a whole table collide.  Pairs are counted over the tables, and those with
at least ``MIN_COLLISIONS`` are verified by their cosine in double precision.  At
the threshold a pair is expected to collide in about 12 of the 100 tables.

Equal vectors are one class, compared once and counted with their number.  Vectors
that are null, zero or hold null or non-finite components link with nothing, nor
do rows without a label or vectors of different lengths.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.llm.common import mix, table
from brickyard.operators.components import components, cut

THRESHOLD = 0.93
TABLES = 100
DIRECTIONS = 16  # per table
WINDOW = 0.3
MIN_COLLISIONS = 1
SEED = 20


def usable(vector: np.ndarray | None) -> np.ndarray | None:
    """The vector in double precision, or None where it cannot be compared."""
    if vector is None or not len(vector):
        return None
    values = np.asarray(vector, dtype=np.float64)
    return values if np.isfinite(values).all() and values.any() else None


def collisions(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """A 64-bit window key per vector and table, for vectors of one length."""
    size = vectors.shape[1]
    random = np.random.default_rng([SEED, size])
    directions = random.standard_normal((size, TABLES * DIRECTIONS))
    directions /= np.linalg.norm(directions, axis=0)
    borders = random.random(TABLES * DIRECTIONS)
    # Windows are in units of the spread that a direction's share of a unit vector has.
    width = WINDOW * 8 / np.sqrt(size)
    unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    cells = np.floor(unit @ directions / width + borders).astype(np.int64).view(np.uint64)
    cells = cells.reshape(len(vectors), TABLES, DIRECTIONS)
    keys = mix(labels.astype(np.int64).view(np.uint64)[:, None] * np.uint64(TABLES)
               + np.arange(TABLES, dtype=np.uint64) + np.uint64(size << 40))
    for i in range(DIRECTIONS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + cells[:, :, i])
    return keys.view(np.int64)


def with_content(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        values = [usable(v) for v in batch["vector"]]
        batch["content"] = [None if v is None else hashlib.md5((v + 0.0).tobytes()).digest() for v in values]
        batch["vector"] = values
        yield batch


def with_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for _, part in batch.groupby(batch["vector"].map(len)):
            for at in range(0, len(part), 2_000):
                some = part.iloc[at:at + 2_000]
                keys = collisions(np.stack(some["vector"].to_list()), some["label"].to_numpy())
                yield pd.DataFrame({"id": some["id"].to_numpy(), "keys": list(keys)})


def cosine(a: pd.Series, b: pd.Series) -> pd.Series:
    """Cosine of each pair of vectors; those of a pair have the same length."""
    sizes, out = a.map(len).to_numpy(), np.empty(len(a))
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        x, y = (np.stack(side.iloc[at].to_list()) for side in (a, b))
        x, y = (v / np.abs(v).max(axis=1, keepdims=True) for v in (x, y))
        xy, xx, yy = (np.einsum("ij,ij->i", p, q) for p, q in ((x, y), (x, x), (y, y)))
        out[at] = xy / np.sqrt(xx * yy)
    return pd.Series(out)


def near_vectors(rows: DataFrame, threshold: float = THRESHOLD, key: str = "vec_id",
                 vector: str = "embedding", label: str = "label") -> DataFrame:
    """One row (key, n_links, component_id, kept) per row of ``rows``; key and label are integers."""
    found = cut(rows.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                            F.col(vector).cast("array<double>").alias("vector"))
                .mapInPandas(with_content, "id long, label long, vector array<double>, content binary"))
    classes = cut(found.where("content is not null and label is not null").groupBy("label", "content")
                  .agg(F.min("id").alias("class"), F.count("*").alias("copies"),
                       F.first("vector").alias("vector"))
                  .withColumn("id", F.monotonically_increasing_id()))
    placed = cut(classes.select("id", "label", "vector").mapInPandas(with_keys, "id long, keys array<long>")
                 .select("id", F.explode("keys").alias("window")))
    pairs = (placed.withColumnRenamed("id", "a").join(placed.withColumnRenamed("id", "b"), "window")
             .where("a < b").groupBy("a", "b").count().where(F.col("count") >= MIN_COLLISIONS))
    left, right = (classes.select(F.col("id").alias(s), *[F.col(c).alias(f"{c}_{s}") for c in (
        "class", "copies", "vector")]) for s in "ab")
    similarity = F.pandas_udf(cosine, "double")
    links = cut(pairs.join(left, "a").join(right, "b")
                .where(similarity("vector_a", "vector_b") >= threshold)
                .select("a", "b", "class_a", "class_b", "copies_a", "copies_b"))
    degrees = (links.select(F.col("a").alias("id"), F.col("copies_b").alias("n"))
               .unionByName(links.select(F.col("b").alias("id"), F.col("copies_a").alias("n")))
               .groupBy("id").agg(F.sum("n").alias("others")))
    groups = components(links.select(F.col("class_a").alias("a"), F.col("class_b").alias("b")))
    known = (classes.join(degrees, "id", "left").select(
        "label", "content", "class", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n"))
        .join(groups.withColumnRenamed("id", "class"), "class", "left"))
    component = F.coalesce("component", "class", "id")
    return found.select("id", "label", "content").join(known, ["label", "content"], "left").select(
        F.col("id").alias(key), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (F.col("id") == component).alias("kept"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all stored vectors."""
    return near_vectors(table(spark, folder, "embeddings"))
