"""Find near-copies: join documents whose sets of five-word shingles are alike.

The method is MinHash LSH. Each text gets several signatures of equal length, here called trees,
and texts with the same signature in a tree meet at a node. Signatures are as long as they can be
while a pair at the threshold still meets somewhere with the target recall. Pairs that meet are
then compared exactly on their whole shingle sets.

Texts with equal sets count as copies and take part once. A node with many texts is split
into blocks, and pairs of blocks are compared in separate tasks. A pair is compared wherever
it meets but counted only at its first tree, so no table of pairs is ever made: each task
returns a count of links per text and ties the texts it linked to the smallest of them.

Nulls and odd rows: a null or blank text has no shingles, is like no other and forms its own
class. A text shorter than five words is one shingle. Rows without a ``doc_id`` are left out.
Repeated rows come back as often as they occur. Columns other than ``doc_id`` and ``text``
are ignored. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.components import components
from encore.llm.shingles import WordHashes, mixed, shingle_set, signature
from encore.llm.tables import blocks_for, read, save

SIMILARITY = 0.8
RECALL = 0.999
TREES = 24
DEEPEST = 16
BLOCK = 256
MEMBERS_PER_BATCH = 2_000


def prefix_length(similarity: float, recall: float, trees: int = TREES) -> int:
    """The longest signature at which a pair meets in one of ``trees`` with the wanted recall."""
    depth = DEEPEST
    while depth > 1 and 1 - (1 - similarity**depth) ** trees < recall:
        depth -= 1
    return depth


def node_keys(shingles: np.ndarray, depth: int, trees: int = TREES) -> np.ndarray:
    """Each tree's signature of ``depth`` values, as one number per tree."""
    keys = np.arange(1, trees + 1, dtype=np.uint64)
    for column in signature(shingles, trees * depth).reshape(trees, depth).T:
        keys = mixed(keys + mixed(column))
    return keys.view(np.int64)


def sketches(docs: DataFrame, depth: int) -> DataFrame:
    """``doc_id``, ``set_id`` (digest of the shingle set; null if empty) and ``nodes``."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for batch in batches:
            ids, nodes = [], []
            for text in batch["text"]:
                shingles = shingle_set(text.as_py(), words)
                ids.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                nodes.append(node_keys(shingles, depth) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(ids, pa.binary()), pa.array(nodes, pa.list_(pa.int64()))],
                ["doc_id", "set_id", "nodes"],
            )

    return docs.mapInArrow(sketch, "doc_id long, set_id binary, nodes array<long>")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """Each ``doc_id`` once, however often its row is repeated, and its whole shingle set as bytes."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for batch in batches:
            found = [shingle_set(text.as_py(), words).tobytes() for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.binary())], ["doc_id", "shingles"])

    # Dealt by id first: the aggregate and the join after it then share one shuffle and one sort.
    return docs.mapInArrow(sets, "doc_id long, shingles binary").repartition("doc_id").groupBy("doc_id").agg(F.min("shingles").alias("shingles"))


def meetings(copies: DataFrame) -> DataFrame:
    """``node``, ``tree``, ``size`` and each ``doc_id`` there, where two or more texts meet.

    Of nodes with the same texts only that of the first tree is kept.
    """
    at = copies.select("doc_id", F.posexplode("nodes").alias("tree", "node"))
    sizes = at.groupBy("node", "tree").agg(
        F.count(F.lit(1)).alias("size"),
        F.bit_xor(F.xxhash64("doc_id")).alias("x"),
        F.bit_xor(F.xxhash64("doc_id", F.lit(1))).alias("y"),
    )
    first = sizes.where("size > 1").groupBy("size", "x", "y").agg(F.min(F.struct("tree", "node")).alias("first"))
    return at.join(first.select("size", "first.*"), ["node", "tree"])


def shared_shingles(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set on the left shares with each on the right."""
    a, b = np.concatenate(left), np.concatenate(right)
    row_a = np.repeat(np.arange(len(left)), [len(x) for x in left])
    row_b = np.repeat(np.arange(len(right)), [len(x) for x in right])
    common = np.intersect1d(a, b)
    total = np.zeros((len(left), len(right)), np.float32)
    for at in range(0, len(common), 8192):
        part = common[at : at + 8192]
        sides = []
        for values, rows, n in ((a, row_a, len(left)), (b, row_b, len(right))):
            place = np.minimum(np.searchsorted(part, values), len(part) - 1)
            has = part[place] == values
            side = np.zeros((n, len(part)), np.float32)
            side[rows[has], place[has]] = 1
            sides.append(side)
        total += sides[0] @ sides[1].T
    return total


def smallest_linked(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0 to ``n`` - 1 linked by pairs ``a``, ``b``: the smallest each can reach."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        after = root.copy()
        np.minimum.at(after, a, least)
        np.minimum.at(after, b, least)
        after = after[after]
        if (after == root).all():
            return root
        root = after


def compare(ids: np.ndarray, block: np.ndarray, copies: np.ndarray, nodes: np.ndarray, sets: list[np.ndarray], tree: int, similarity: float) -> tuple:
    """Links among texts in order of id, of one block or between two: ids, links, smallest."""
    left = np.flatnonzero(block == block.min())
    right = np.flatnonzero(block == block.max())
    shared = shared_shingles([sets[i] for i in left], [sets[i] for i in right])
    sizes = np.array([len(x) for x in sets])
    alike = shared >= similarity * (sizes[left][:, None] + sizes[right][None, :] - shared) - 1e-6
    i, j = np.nonzero(alike)
    i, j = left[i], right[j]
    once = i < j if block.min() == block.max() else np.ones(len(i), bool)
    i, j = i[once], j[once]
    first_met = np.concatenate(
        [(nodes[i[k : k + 65536]] == nodes[j[k : k + 65536]]).argmax(axis=1) for k in range(0, len(i), 65536)] or [i]
    )
    i, j = i[first_met == tree], j[first_met == tree]
    links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
    linked = np.flatnonzero(links)
    return ids[linked], links[linked].astype(np.int64), ids[smallest_linked(i, j, len(ids))[linked]]


def links_of(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """``doc_id``, ``links`` and ``smallest``: partial counts and ties from each comparison."""
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    dealt = members.withColumn("block", F.pmod(F.xxhash64("doc_id", "node"), blocks).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), blocks - 1))
    )
    dealt = save(
        dealt.select(
            "doc_id", "copies", "nodes", "tree", "node", "block",
            F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        ),
        "members",
    )
    batches = blocks_for(dealt.count(), MEMBERS_PER_BATCH)

    def count(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("node", "low", "high", "doc_id")])
        ids, node, low, high, block, copies, tree = (
            table[c].to_numpy() for c in ("doc_id", "node", "low", "high", "block", "copies", "tree")
        )
        nodes = table["nodes"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]]
        new = (np.diff(node) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)
        out = []
        for own in np.split(np.arange(len(ids)), np.flatnonzero(new) + 1):
            own = own[np.r_[True, np.diff(ids[own]) != 0]]
            if len(own) > 1 and (low[own[0]] == high[own[0]] or len(np.unique(block[own])) == 2):
                out.append(compare(ids[own], block[own], copies[own], nodes[own], [sets[i] for i in own], tree[own[0]], similarity))
        columns = [np.concatenate(x) for x in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("doc_id", "links", "smallest"), columns, strict=True)))

    return (
        dealt.join(sets, "doc_id")
        .groupBy(F.pmod(F.xxhash64("node", "low", "high"), F.lit(batches)).alias("batch"))
        .applyInArrow(count, "doc_id long, links long, smallest long")
    )


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """``doc_id``, ``class_id`` and ``links`` for each document.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    ``similarity``; ``links`` counts a document's partners. A class holds all documents that
    links lead to, and ``class_id`` is the smallest ``doc_id`` in it.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id IS NOT NULL")
    found = save(sketches(docs, prefix_length(similarity, recall)), "sketches")
    copies = save(
        found.where("set_id IS NOT NULL")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"), F.any_value("nodes").alias("nodes")),
        "copies",
    )
    members = meetings(copies).join(copies.select("doc_id", "copies", "nodes"), "doc_id")
    sets = shingle_sets(docs.join(members.select("doc_id").distinct(), "doc_id", "left_semi"))
    links = save(links_of(members, sets, similarity), "counted")
    roots = components(links.select(F.col("doc_id").alias("a"), F.col("smallest").alias("b")))
    classes = (
        copies.join(links.groupBy("doc_id").agg(F.sum("links").alias("links")), "doc_id", "left")
        .join(roots, F.col("doc_id") == F.col("node"), "left")
        .select(
            "set_id",
            F.coalesce("root", "doc_id").alias("class_id"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
        )
    )
    return found.join(classes, "set_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links")
    )


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its class of near-copies and its number of partners."""
    return near_duplicates(read(spark, base, "documents"))
