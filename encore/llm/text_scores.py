"""Score texts by how well a model of the corpus predicts them.

The model is prediction by partial matching over bytes. A trie of contexts of up to five bytes
counts which byte follows each. A byte is coded in the longest known context; if it was never
seen there, an escape is coded, as likely as the context has kinds of followers, and the next
shorter context codes it without the bytes already ruled out. Every context counts, however rare.

So a byte's probability depends on that byte and the five before it: its run. Each block of documents
sends its different runs, dealt by the last three bytes of the context, to tasks that see all
counts of these contexts. They send back the logs of the probabilities. Only runs of up to three bytes, whose number is
bounded by the alphabet and not by the corpus, are known to every task.

A base score comes along: the text's words under smoothed word frequencies. Documents lie in
blocks of about ``BLOCK_CHARS`` characters. A block counts its own words and is only sent the counts of those
that other blocks have too. Texts travel compressed.

Texts are lower-cased (A to Z) first. Nulls and odd rows: a null text scores as an empty one,
which has its end to code. Repeated rows come back as often as they occur. Columns other than
``doc_id`` and ``text`` are ignored. With nothing to learn from, all bytes are equally likely.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from zstandard import ZstdCompressor, ZstdDecompressor

from encore.llm.tables import blocks_for, read, save

LONGEST = 5
SHORT = 3
BLOCK_CHARS = 32_000_000
CHUNK = 1 << 18
RUNS_HELD = 1 << 22
# Into how many parts contexts are dealt, at least.
PARTS = 1024
END = b"\0"
PLACED = "doc_id long, held_out boolean, block long, size long, text binary"
SCORED = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


class Order(NamedTuple):
    """Contexts of one length and their followers, with natural logs of what coding needs."""

    grams: np.ndarray  # context and follower, in order
    direct: np.ndarray  # log-probability of the follower
    count: np.ndarray  # log of how often it follows
    contexts: np.ndarray
    escape: np.ndarray  # log-probability of an escape
    below: np.ndarray  # log of the next shorter context's total without this one's followers
    below_escape: np.ndarray  # log-probability of an escape from there
    total: np.ndarray  # how often each context occurs
    kinds: np.ndarray  # how many different followers it has


def slot(grams: np.ndarray, slots: int) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - (slots - 1).bit_length())


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def slots_of(keys: np.ndarray) -> np.ndarray:
    """First guess at each key's row, by hash."""
    slots = np.zeros(1 << (4 * len(keys)).bit_length(), np.int32)
    slots[slot(keys, len(slots))] = np.arange(len(keys), dtype=np.int32)
    return slots


def rows_of(keys: np.ndarray, slots: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Rows of keys that exist: most by one guess, the rest by search."""
    at = slots[slot(wanted, len(slots))]
    rest = np.flatnonzero(keys[at] != wanted)
    at[rest] = np.searchsorted(keys, wanted[rest])
    return at


def shorter(grams: np.ndarray, length: int) -> np.ndarray:
    """The last ``length`` bytes of longer runs."""
    return grams & np.uint64((1 << 8 * length) - 1)


def trie(levels: list[tuple[np.ndarray, np.ndarray]], known: list[Order] | None = None) -> list[Order]:
    """Orders from sorted runs of 1, 2, ... bytes and their counts, or of those longer than in ``known``."""
    found = list(known or [])
    for length, (grams, n) in enumerate(levels, len(found)):
        if not len(grams):
            break
        contexts, where = np.unique(grams >> np.uint64(8), return_inverse=True)
        total, kind = np.bincount(where, n), np.bincount(where).astype(float)
        below, below_escape = np.zeros(len(contexts)), np.zeros(len(contexts))
        if length:
            last = found[-1]
            parent = find(last.contexts, shorter(contexts, length - 1))[0]
            ruled_out = np.bincount(where, np.exp(last.count[find(last.grams, shorter(grams, length))[0]]))
            new = np.maximum(last.kinds[parent] - kind, 0)
            left = np.maximum(np.round(last.total[parent] - ruled_out), 0) + new
            some = new > 0
            below[some] = np.log(left[some])
            below_escape[some] = np.log(new[some] / left[some])
        found.append(Order(grams, np.log(n / (total + kind)[where]), np.log(n), contexts, np.log(kind / (total + kind)), below, below_escape, total, kind))
    return found


def log_probabilities(model: list[Order], runs: np.ndarray) -> np.ndarray:
    """For each run of ``LONGEST`` + 1 bytes the natural log of its last byte's probability."""
    total, left, above = np.zeros(len(runs)), np.arange(len(runs)), np.full(len(runs), -1)
    for length in range(len(model) - 1, -1, -1):
        order, up = model[length], model[min(length + 1, len(model) - 1)]
        own = shorter(runs[left], length + 1)
        at, known = find(order.grams, own)
        escaped = above >= 0
        first, after = known & ~escaped, known & escaped
        total[left[first]] += order.direct[at[first]]
        total[left[after]] += order.count[at[after]] - up.below[above[after]]
        left, own, above, escaped = left[~known], own[~known], above[~known], escaped[~known]
        if not len(left):
            return total
        at, known = find(order.contexts, own >> np.uint64(8))
        total[left[escaped]] += up.below_escape[above[escaped]]
        total[left[known & ~escaped]] += order.escape[at[known & ~escaped]]
        above = np.where(known, at, -1)
    total[left] -= np.log(256 - (len(model[0].grams) if model else 0))
    return total


def runs_of(text: bytes) -> np.ndarray:
    """For each byte and the end of a text, that byte with the ``LONGEST`` before it."""
    data = np.frombuffer(END * LONGEST + text.replace(END, b" ") + END, np.uint8)
    total = np.zeros(len(data) - LONGEST, np.uint64)
    for i in range(LONGEST + 1):
        total = total << np.uint64(8) | data[i : i + len(total)]
    return total


def unpacked(texts: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    unpack = ZstdDecompressor()
    return (unpack.decompress(text.as_py()) for text in texts)


def in_blocks(docs: DataFrame, held_out: Column) -> DataFrame:
    """Documents with their lower-case bytes, compressed, and the number of their block."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, chars, pack = TaskContext.get().partitionId() << 24, 0, ZstdCompressor()
        for batch in batches:
            texts, blocks, sizes = [], [], []
            for text in batch["text"]:
                data = (text.as_py() or "").encode("utf-8", "replace").lower()
                texts.append(pack.compress(data))
                blocks.append(block)
                sizes.append(len(data))
                chars += len(data)
                if chars >= BLOCK_CHARS:
                    block, chars = block + 1, 0
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], pa.array(blocks, pa.int64()), pa.array(sizes, pa.int64()), pa.array(texts, pa.binary())],
                ["doc_id", "held_out", "block", "size", "text"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("text").cast("string"))
    return rows.mapInArrow(place, PLACED)


def block_words(placed: DataFrame) -> DataFrame:
    """``block``, ``word`` and ``n``, its count in texts to learn from. The end is the empty word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[int, Counter] = defaultdict(Counter)
            held: dict[int, set] = defaultdict(set)
            for block, out, text in zip(batch["block"].to_pylist(), batch["held_out"].to_pylist(), unpacked(batch["text"]), strict=True):
                words = text.split()
                words.append(b"")
                (held if out else found)[block].update(words)
            for block in {*found, *held}:
                words = found[block]
                for word in held[block]:
                    words.setdefault(word, 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(words), block)), pa.array(list(words), pa.binary()), pa.array(list(words.values()), pa.int64())],
                    ["block", "word", "n"],
                )

    return placed.mapInArrow(count, "block long, word binary, n long")


def merged(counts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Runs in order and how often each occurs, from several such counts."""
    runs, n = (np.concatenate(x) for x in zip(*counts, strict=True))
    order = np.argsort(runs, kind="stable")
    runs = runs[order]
    first = np.flatnonzero(np.r_[True, runs[1:] != runs[:-1]][: len(runs)])
    return runs[first], np.add.reduceat(n[order], first) if len(first) else n


def packed(values: np.ndarray, pack: ZstdCompressor) -> bytes:
    """Numbers, compressed: first the lowest byte of each, then the next."""
    return pack.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T))


def numbers(data: bytes, kind: type, unpack: ZstdDecompressor) -> np.ndarray:
    found = np.frombuffer(unpack.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(found.T).view(kind).ravel()


def short_runs(placed: DataFrame) -> list[Order]:
    """The orders of all runs of up to ``SHORT`` bytes to learn from."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, waiting, size = np.zeros(1 << 8 * SHORT, np.int64), [], 0
        for batch in batches:
            for text in unpacked(batch["text"]):
                waiting.append(shorter(runs_of(text), SHORT).astype(np.int64))
                size += len(waiting[-1])
                if size >= RUNS_HELD:
                    total += np.bincount(np.concatenate(waiting), minlength=len(total))
                    waiting, size = [], 0
        if waiting:
            total += np.bincount(np.concatenate(waiting), minlength=len(total))
        runs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(runs), pa.array(total[runs])], ["run", "n"])

    rows = placed.where("NOT held_out").select("text").mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).toArrow()
    runs, n = rows["run"].to_numpy().view(np.uint64), rows["n"].to_numpy().astype(float)
    return trie([merged([(shorter(runs, length), n)]) for length in range(1, SHORT + 1)])


def block_runs(placed: DataFrame, parts: int) -> DataFrame:
    """``part``, ``block``, its different ``runs`` there, and how often (``n``) each is to be learnt."""

    def rows(block: int, counts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        pack = ZstdCompressor()
        runs, n = merged(counts)
        part = slot(shorter(runs >> np.uint64(8), SHORT), 1 << 32) % np.uint64(parts)
        order = np.argsort(part.astype(np.uint16 if parts <= 1 << 16 else np.uint64), kind="stable")
        runs, n, part = runs[order], n[order].astype(np.uint32), part[order]
        ends = np.append(np.flatnonzero(part[1:] != part[:-1]) + 1, len(part))
        pieces = list(zip(np.append(0, ends[:-1]), ends, strict=True))
        return pa.RecordBatch.from_arrays(
            [
                pa.array(part[ends - 1].astype(np.int64)), pa.array(np.full(len(ends), block)),
                pa.array([packed(runs[a:b], pack) for a, b in pieces], pa.binary()), pa.array([packed(n[a:b], pack) for a, b in pieces], pa.binary()),
            ],
            ["part", "block", "runs", "n"],
        )

    def counted(texts: dict[bool, list[np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for held, found in texts.items():
            runs, n = np.unique(np.concatenate(found), return_counts=True)
            yield runs, n * (not held)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, counts, waiting, size = None, [], defaultdict(list), 0
        for batch in batches:
            for block, held, text in zip(batch["block"].to_pylist(), batch["held_out"].to_pylist(), unpacked(batch["text"]), strict=True):
                if size >= RUNS_HELD or block != current:
                    counts += counted(waiting)
                    waiting, size = defaultdict(list), 0
                if block != current and counts:
                    yield rows(current, counts)
                    counts = []
                current = block
                waiting[held].append(runs_of(text))
                size += len(waiting[held][-1])
        if waiting:
            yield rows(current, [*counts, *counted(waiting)])

    return placed.select("block", "held_out", "text").mapInArrow(count, "part long, block long, runs binary, n binary")


def run_scores(placed: DataFrame) -> DataFrame:
    """``block``, its different ``runs`` and the ``logs`` of their last bytes' probabilities, in pieces."""
    size = placed.agg(F.sum("size")).first()[0] or 0
    short = placed.sparkSession.sparkContext.broadcast(short_runs(placed))

    def score(table: pa.Table) -> pa.Table:
        pack, unpack = ZstdCompressor(), ZstdDecompressor()
        own = [numbers(x.as_py(), np.uint64, unpack) for x in table["runs"]]
        runs, n = merged([(x, numbers(y.as_py(), np.uint32, unpack).astype(np.int64)) for x, y in zip(own, table["n"], strict=True)])
        learnt = n > 0
        levels = [merged([(shorter(runs[learnt], length), n[learnt].astype(float))]) for length in range(SHORT + 1, LONGEST + 2)]
        logs = log_probabilities(trie(levels, short.value), runs).astype(np.float32)
        found = [packed(logs[np.searchsorted(runs, x)], pack) for x in own]
        return pa.table([table["block"], table["runs"], pa.array(found, pa.binary())], ["block", "runs", "logs"])

    parts = max(PARTS, blocks_for(size, BLOCK_CHARS))
    return block_runs(placed, parts).groupBy("part").applyInArrow(score, "block long, runs binary, logs binary")


def scored(docs: DataFrame, held_out: Column) -> DataFrame:
    """Scores (log10) of every document by what the rows that aren't ``held_out`` teach.

    Also the number of tokens, of those known from learning, and of all tokens learnt from.
    """
    placed = save(in_blocks(docs, held_out), "texts")
    same = Window.partitionBy("word")
    words = block_words(placed).select(
        "block", "word", "n", F.sum("n").over(same).alias("count"), (F.row_number().over(same.orderBy("block")) == 1).alias("first")
    )
    sent = F.col("count") != F.col("n")
    elsewhere = save(
        words.where("count > 0 AND (first OR count != n)").select(
            "block", F.when(sent, F.col("word")).alias("word"), "count", "first", sent.alias("sent")
        ),
        "words",
    )
    n, v = elsewhere.where("first").agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    unseen = float(np.log10(1 / (n + v + 1)))

    def score(texts: pa.Table, own: pa.Table) -> pa.Table:
        unpack = ZstdDecompressor()
        pieces = own.filter(pc.is_valid(own["runs"]))
        own = own.filter(pc.is_null(own["runs"]))
        keys = np.concatenate([numbers(x.as_py(), np.uint64, unpack) for x in pieces["runs"]])
        order = np.argsort(keys)
        keys, logs = keys[order], np.concatenate([numbers(x.as_py(), np.float32, unpack) for x in pieces["logs"]])[order]
        slots = slots_of(keys)
        counts = Counter()
        for held, text in zip(texts["held_out"].to_pylist(), unpacked(texts["text"]), strict=True):
            if not held:
                counts.update(text.split())
                counts[b""] += 1
        counts = dict(counts) | dict(zip(own["word"].to_pylist(), own["count"].to_pylist(), strict=True))
        shares = np.log10((np.fromiter(counts.values(), float, len(counts)) + 1) / (n + v + 1))
        known = dict(zip(counts, shares.tolist(), strict=True))
        out = []
        for doc_id, held, text in zip(texts["doc_id"].to_pylist(), texts["held_out"].to_pylist(), unpacked(texts["text"]), strict=True):
            tokens = text.split()
            tokens.append(b"")
            base = np.array([known.get(x, unseen) for x in tokens])
            runs = runs_of(text)
            total = sum(float(logs[rows_of(keys, slots, runs[at : at + CHUNK])].sum(dtype=float)) for at in range(0, len(runs), CHUNK))
            out.append((doc_id, held, len(tokens), int((base != unseen).sum()), float(base.sum()), total / np.log(10)))
        kinds = (pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64())
        names = ("doc_id", "held_out", "n_tokens", "n_known", "base_score", "score")
        return pa.table([pa.array([x[i] for x in out], kind) for i, kind in enumerate(kinds)], names)

    own = elsewhere.where("sent").select("block", "word", "count").unionByName(run_scores(placed), allowMissingColumns=True)
    return (
        placed.groupBy("block").cogroup(own.groupBy("block")).applyInArrow(score, SCORED)
        .select("doc_id", "held_out", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"), "base_score", "score")
    )


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score all documents, a seventh of them by a model that has not seen them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return scored(read(spark, base, "documents"), held_out)
