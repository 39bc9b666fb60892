"""Near-duplicate detection with an LSH forest.

Documents are sets of word shingles. Each tree of the forest is one sorted order
of the documents by a label of several min-hashes, so documents that agree on
more of them lie closer together. Documents whose labels begin alike are candidates: three
common hashes are enough in sparse regions of an order, and crowded regions are
divided by the fourth.

Documents with equal sets are one node from the start. In every region, nodes are first compared
by their signatures, which is cheap and lets through all pairs that can be similar enough.
What stays together forms candidate groups. Their texts meet once, and every pair is
decided on the full sets. Regions and groups are compared in blocks, so large
groups spread over many tasks, and tasks return connections of nodes, never lists of pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from stratus.llm.batches import add_columns, as_documents, column, field_of, saved, texts_of
from stratus.llm.cells import compare, edges_of, merge_groups
from stratus.llm.words import mix, split_words, window_hashes

SHINGLE = 5
SIMILARITY_PERCENT = 75
TREES = 24
LEVELS = 4
# Nodes with three common hashes in a tree from which on the fourth must agree too.
CROWD = 1000
# What is compared at a time: so many nodes at most, and so many bytes of text.
BLOCK = 1024
BLOCK_BYTES = 1 << 25

_SEEDS = np.random.default_rng(7).integers(1, 2**32, (2, TREES * LEVELS), dtype=np.uint32) | np.uint32(1)
# Share of equal min-hashes below which a pair has less than one chance in 10,000 to be similar enough.
_MIN_AGREEMENT = 0.57


def shingles(text: bytes, size: int = SHINGLE) -> np.ndarray:
    """Sorted hashes of a text's distinct word shingles; a shorter text is one shingle."""
    words = split_words(text, lower=True)[0]
    return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else words


def signature(hashes: np.ndarray) -> np.ndarray:
    """16 bits of the smallest value of a set under each of the hash functions."""
    values, smallest = (hashes >> np.uint64(32)).astype(np.uint32), None
    for begin in range(0, len(values), 4096):
        part = ((values[begin:begin + 4096, None] ^ _SEEDS[0]) * _SEEDS[1]).min(axis=0)
        smallest = part if smallest is None else np.minimum(smallest, part)
    return (smallest & np.uint32(0xFFFF)).astype(np.uint16)


def describe(rows: DataFrame, text: str) -> DataFrame:
    """Add the size of each document's set, its ``node`` (a hash of the set) and its signature."""
    def compute(batch: pa.RecordBatch) -> list:
        sizes, nodes, signatures = [], [], []
        for value in texts_of(field_of(batch, text)):
            hashes = shingles(value)
            sizes.append(len(hashes))
            nodes.append(int(mix(mix(hashes).sum(keepdims=True) + np.uint64(len(hashes))).view(np.int64)[0])
                         if len(hashes) else None)
            signatures.append(signature(hashes).tobytes() if len(hashes) else None)
        return [sizes, nodes, signatures]

    return add_columns(rows, StructType([column("n_shingles", LongType()), column("node", LongType()),
                                         column("signature", BinaryType())]), compute)


def forest_regions(nodes: DataFrame, crowd: int = CROWD) -> DataFrame:
    """The regions (``place``) of all trees in which each node has neighbours."""
    def label(batch: pa.RecordBatch) -> list:
        hashes = np.frombuffer(b"".join(batch.column("signature").to_pylist()), dtype=">u2")
        return [hashes.view(">i8").astype(np.int64).reshape(-1, TREES).tolist()]

    labels = add_columns(nodes.select("node", "signature"), StructType([column("labels", ArrayType(LongType()))]), label)
    placed = (labels.select("node", F.posexplode("labels").alias("tree", "label"))
              .select("node", "label", F.xxhash64("tree", F.shiftright("label", 16)).alias("place")))
    sizes = saved(placed.groupBy("place").count().where("count > 1"))
    deeper = F.when(F.col("count") > crowd, F.xxhash64("place", "label")).otherwise(F.col("place"))
    return placed.join(sizes, "place").select("node", deeper.alias("place"))


def read_signatures(values: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_pylist()), dtype=np.uint16).reshape(-1, TREES * LEVELS)


def agreeing(signatures: np.ndarray) -> np.ndarray:
    """Which pairs of signatures agree enough for their sets to be similar."""
    return np.concatenate([(signatures[begin:begin + 32, None] == signatures).mean(axis=2) >= _MIN_AGREEMENT
                           for begin in range(0, len(signatures), 32)])


def read_shingles(values: pa.Array) -> list[np.ndarray]:
    return [shingles(text) for text in texts_of(values)]


def similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of different sets are similar enough, by the exact sizes of their intersections."""
    sizes = np.array([len(one) for one in sets])
    member = np.repeat(np.arange(len(sets)), sizes)
    _, shingle, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Shingles of a single set are in no intersection.
    shared = counts[shingle] > 1
    member, shingle = member[shared], (np.cumsum(counts > 1) - 1)[shingle[shared]]
    order = np.argsort(shingle, kind="stable")
    member, shingle = member[order], shingle[order]
    common = np.zeros((len(sets), len(sets)))
    for first in range(0, int(shingle[-1]) + 1 if len(shingle) else 0, 4096):
        begin, end = np.searchsorted(shingle, [first, first + 4096])
        present = np.zeros((len(sets), 4096), dtype=np.float32)
        present[member[begin:end], shingle[begin:end] - first] = 1
        common += present @ present.T
    return 100 * common >= percent * (sizes[:, None] + sizes - common)


def row_key(table: DataFrame) -> Column:
    """The hash by which ``find_near_duplicates`` names the rows of ``table``."""
    return F.xxhash64(F.struct(*[F.col(f"`{name}`") for name in table.columns]))


def find_near_duplicates(documents: DataFrame, text: str = "text", doc_id: str = "doc_id",
                         percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Group documents that are linked by a shingle similarity of at least ``percent``.

    Returns one row per document: its ``id``, ``key`` (``row_key`` of the table),
    ``n_shingles``, ``component_id`` (the smallest id in its group) and ``kept``
    (true for one row of each group, the one with that id). Words are runs of
    anything but ASCII blanks, with A-Z lower-cased. Null, empty and blank texts
    have no shingles and stay alone; a text of fewer than five words is one
    shingle. Rows with equal texts are always in one group. Rows that repeat an
    id are told apart by their key; fully equal rows share it and are kept or
    dropped together. A row without an id is kept only if its whole group has none.
    """
    rows = as_documents(documents)
    described = saved(describe(rows, text).select(
        F.xxhash64("document").alias("key"), F.col(f"document.`{doc_id}`").alias("id"), "n_shingles", "node", "signature"))
    nodes = saved(described.where("node IS NOT NULL").groupBy("node").agg(
        F.first("signature").alias("signature"), F.min("key").alias("key")).withColumn("copies", F.lit(1).cast("long")))
    alone = nodes.select("node", F.col("node").alias("group"))

    regions = forest_regions(nodes).join(nodes.select("node", "copies", "signature"), "node")
    candidates = merge_groups(alone, edges_of(compare(regions, "place", "signature", F.lit(1 / BLOCK), read_signatures, agreeing)))
    joined = candidates.join(candidates.groupBy("group").count().where("count > 1"), "group").select("node", "group")
    # Candidates grow with the documents, so both sides are shuffled at every size.
    wanted = nodes.select("node", "key", "copies").join(joined, "node").hint("shuffle_hash")
    texts = saved(rows.select(F.xxhash64("document").alias("key"), F.col(f"document.`{text}`").alias("text")).join(wanted, "key")
                  .groupBy("node", "group", "copies").agg(F.min("text").alias("text")))
    share = F.greatest(F.lit(1 / BLOCK), F.octet_length("text") / BLOCK_BYTES)
    groups = merge_groups(alone, edges_of(compare(texts, "group", "text", share, read_shingles,
                                                  lambda sets: similar(sets, percent))))

    named = described.join(groups, "node", "left").select(
        "key", "id", "n_shingles", F.coalesce("group", "node").alias("group"))
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "key")).alias("first")
    grouped = named.join(named.where("group IS NOT NULL").groupBy("group").agg(first), "group", "left")
    return grouped.select("id", "key", "n_shingles", F.coalesce("first.id", "id").alias("component_id"),
                          (F.col("first").isNull() | (F.col("key") == F.col("first.key"))).alias("kept"))
