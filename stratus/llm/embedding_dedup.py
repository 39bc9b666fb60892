"""Groups of embeddings that point the same way, found with Euclidean p-stable hashing.

Vectors are scaled to length one, so a cosine of 0.98 is a distance of 0.2. A table of
the hash projects them on random directions and cuts each projection into cells of fixed
width; close vectors fall into the same cells in at least one of the tables, except
about 2 in 1,000 pairs right at the limit. Three steps follow from the buckets:

1. Equal vectors are one node from the start.
2. In every bucket, nodes are compared by sketches of 16 bytes, further projections that
   tell chance meetings from close vectors. What stays together forms candidate groups.
3. The vectors of each candidate group meet once, and every pair gets its exact cosine.

So vectors themselves move only once, links inside a group are counted exactly, and no
list of pairs is ever written: tasks return one row for each node they compared. Large
buckets and groups are compared in blocks of ``BLOCK`` nodes, spread over many tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from stratus.llm.batches import add_columns, column, saved
from stratus.llm.cells import compare, edges_of, merge_groups
from stratus.llm.words import mix

COSINE = 0.98
TABLES = 16
PROJECTIONS = 8
# Width of a cell in multiples of the largest distance of linked vectors.
CELL_WIDTH = 6
SKETCH = 16
SKETCH_SCALE = 30
# Squared sketch distance in multiples of the squared distance; linked vectors pass it in all but 1 in 5,000 cases.
SKETCH_LIMIT = 45
BLOCK = 2048


def unit_vectors(values: pa.Array) -> np.ndarray:
    """Vectors of length one in double precision, one per row; shorter ones are filled up with zeros."""
    lengths = values.value_lengths().to_numpy(zero_copy_only=False)
    vectors = np.zeros((len(lengths), max(lengths, default=0)))
    vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = values.flatten().to_numpy(zero_copy_only=False)
    if vectors.size:
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
    return vectors


def hashed(nodes: DataFrame, cosine: float) -> DataFrame:
    """Add the bucket of each node in every table (``buckets``) and its ``sketch``."""
    width = CELL_WIDTH * np.sqrt(2 - 2 * cosine)

    def compute(batch: pa.RecordBatch) -> list:
        vectors = unit_vectors(batch.column("vector"))
        chance = np.random.default_rng(5)
        offsets = chance.random(TABLES * PROJECTIONS)
        weights = chance.integers(1, 2**63, (TABLES, PROJECTIONS), dtype=np.uint64) | np.uint64(1)
        # Drawn row by row, so vectors of all lengths share their first directions.
        directions = chance.standard_normal((vectors.shape[1], TABLES * PROJECTIONS + SKETCH))
        projected = vectors @ directions
        cells = np.floor(projected[:, :-SKETCH] / width + offsets).astype(np.int64).view(np.uint64)
        buckets = mix((cells.reshape(-1, TABLES, PROJECTIONS) * weights).sum(axis=2)
                      + np.arange(TABLES, dtype=np.uint64))
        kinds = batch.column("kind").to_numpy().view(np.uint64)
        sketch = np.clip(np.rint(projected[:, -SKETCH:] * SKETCH_SCALE), -127, 127).astype(np.int8)
        return [mix(buckets ^ kinds[:, None]).view(np.int64).tolist(), [row.tobytes() for row in sketch]]

    return add_columns(nodes, StructType([column("buckets", ArrayType(LongType())), column("sketch", BinaryType())]),
                       compute)


def find_similar_vectors(vectors: DataFrame, vector: str = "embedding", kind: str = "label", vec_id: str = "vec_id",
                         cosine: float = COSINE) -> DataFrame:
    """Group the vectors of each ``kind`` that are linked by a cosine of at least ``cosine``.

    Returns one row per vector: ``id``, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest id reachable over links) and ``kept`` (true for the
    row with that id; rows that repeat the id share the answer). Links with a smaller cosine
    are never made. Rows without a kind or vector, and vectors that are empty, zero or have
    null or non-finite components, are linked with nothing, as are vectors of different
    lengths. A row without an id counts as a link but names no group; it is kept only if
    its whole group has no id. An empty table gives an empty result.
    """
    components = F.col("vector")
    finite = F.forall(components, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("kind").isNotNull() & finite & F.exists(components, lambda x: x != 0)
    rows = vectors.select(F.col(f"`{vec_id}`").alias("id"), F.xxhash64(F.col(f"`{kind}`"), F.size(f"`{vector}`")).alias("hash"),
                          F.col(f"`{kind}`").alias("kind"), F.col(f"`{vector}`").alias("vector"))
    rows = rows.select("id", "vector", F.col("hash").alias("kind"), F.when(usable, F.xxhash64("hash", "vector")).alias("node"))
    nodes = saved(rows.where("node IS NOT NULL").groupBy("node").agg(
        F.first("kind").alias("kind"), F.first("vector").alias("vector"), F.count("*").alias("copies"),
        F.min("id").alias("id")))

    share = F.lit(1 / BLOCK)
    limit = SKETCH_LIMIT * SKETCH_SCALE ** 2 * (2 - 2 * cosine)

    def sketches(values: pa.Array) -> np.ndarray:
        return np.frombuffer(b"".join(values.to_pylist()), dtype=np.int8).reshape(-1, SKETCH).astype(np.float32)

    def near(rows: np.ndarray) -> np.ndarray:
        sizes = np.einsum("ij,ij->i", rows, rows)
        return sizes[:, None] + sizes - 2 * (rows @ rows.T) <= limit

    def alike(rows: np.ndarray) -> np.ndarray:
        return rows @ rows.T >= cosine

    buckets = hashed(nodes, cosine).select("node", "copies", "sketch", F.explode("buckets").alias("bucket"))
    candidates = merge_groups(nodes.select("node", F.col("node").alias("group")),
                              saved(edges_of(compare(buckets, "bucket", "sketch", share, sketches, near))))
    found = saved(compare(nodes.join(candidates, "node"), "group", "vector", share, unit_vectors, alike))
    groups = merge_groups(nodes.select("node", F.col("node").alias("group")), edges_of(found))

    members = nodes.select("node", "copies", "id").join(groups, "node")
    summary = saved(members.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
                    .join(members.groupBy("group").agg(F.min("id").alias("component_id")), "group")
                    .select("node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    own = F.col("links").isNull()
    component = F.when(own, F.col("id")).otherwise(F.col("component_id"))
    return rows.select("id", "node").join(summary, "node", "left").select(
        "id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"))
