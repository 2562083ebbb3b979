"""Pack tokenised documents into fixed-length training sequences with little padding.

The method is minimum bin slack. A sequence starts with the longest remaining piece, and
a subset-sum table over the lengths still available, kept as the bits of one integer, finds
the combination that fills the rest best. Pieces of one length are interchangeable, so the
solver works on the number of pieces per length alone: a table of at most ``capacity`` rows
whatever the corpus size. A combination found once is used as often as the counts allow.
Spark then numbers the pieces of each length in parallel, and a piece's number decides its
sequence and offset by arithmetic.

Nulls and odd rows: a null text packs as an empty one, which still has its end token.
Repeated rows are packed once per row. Columns other than ``doc_id`` and ``text`` are
ignored. An empty table gives an empty result.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from encore.llm.tables import blocks_for, read, save

SEQUENCE_TOKENS = 2048
END_ID = 0
ROWS_PER_BLOCK = 200_000
# Encoded words a worker remembers; at this many it forgets them all and goes on.
REMEMBERED_WORDS = 1_000_000
LONGEST_REMEMBERED = 64
# Words of Latin letters up to here are one piece for the tokenizer, whatever stands around them.
LATIN_END = "\u0250"


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the other bytes follow from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b if b in visible else 256 + hidden.index(b)) for b in range(256)]


BYTE_LETTERS = byte_letters()

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = PIECES + ", sequence_id long, offset long"


class WordIds(dict):
    """Encoded form of each blank-free stretch of text, as little-endian 32-bit ids.

    The tokenizer splits at white space before anything else, so a text's ids are those of
    its stretches in a row, and most stretches occur again and again. It also splits between
    a letter and the stop or comma behind it, and it lower-cases; both let stretches share
    one encoding.
    """

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.one_word = self.tokenizer.model.tokenize

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(".,")
        if stem != word and stem and stem[-1].isalpha():
            ids = self[stem] + self[word[len(stem) :]]
        elif word.isalpha() and max(word) < LATIN_END:
            small = normalize("NFC", word).lower()
            letters = "".join(BYTE_LETTERS[b] for b in small.encode())
            ids = self[small] if small != word else packed([x.id for x in self.one_word(letters)])
        else:
            ids = packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join([self[word] for word in text.replace("\n", " ").split(" ")])


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def word_ids(tokenizer_json: str) -> WordIds:
    """One memory of encoded words per worker process, kept between its tasks."""
    return WordIds(tokenizer_json)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID, with_ids: bool = False
) -> DataFrame:
    """One row per piece of each document's ids: ``capacity`` ids at most, cut from the start.

    ``start`` counts the document's ids before the piece and ``ids_crc32`` is the checksum of
    the piece's ids as little-endian 32-bit numbers. ``with_ids`` adds those bytes as ``ids``.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    step, end = 4 * capacity, np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(vocabulary.value)
        for batch in batches:
            out: dict[str, list] = {"doc_id": [], "piece": [], "start": [], "length": [], "ids_crc32": [], "ids": []}
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = words.encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at : at + step]
                    out["doc_id"].append(doc_id)
                    out["piece"].append(piece)
                    out["start"].append(at // 4)
                    out["length"].append(len(part) // 4)
                    out["ids_crc32"].append(zlib.crc32(part))
                    if with_ids:
                        out["ids"].append(part)
            columns = [pa.array(out[k], t) for k, t in (("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()))]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.array(out["ids"], pa.binary()))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, PIECES + (", ids binary" if with_ids else "")
    )


def fullest(counts: dict[int, int], room: int) -> list[int]:
    """Lengths, each at most ``counts`` times, with the largest sum that fits in ``room``.

    Bit ``s`` of ``reach`` says that sum ``s`` can be made. Lengths enter from the longest
    down until ``room`` is met exactly; the steps are then followed back.
    """
    reach, steps = 1, []
    mask = (1 << (room + 1)) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, times = min(counts[length], room // length), 1
        while left:
            times = min(times, left)
            steps.append((reach, length, times))
            reach |= (reach << (length * times)) & mask
            left -= times
            times *= 2
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, []
    for before, length, times in reversed(steps):
        if not before >> total & 1:
            chosen += [length] * times
            total -= length * times
    return chosen


def plan(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[list[int], int]]:
    """Combinations of lengths and how many sequences use each, until all pieces are placed."""
    left, found = {k: v for k, v in counts.items() if v}, []
    while left:
        longest = max(left)
        left[longest] -= 1
        chosen = [longest, *fullest({k: v for k, v in left.items() if v}, capacity - longest)]
        left[longest] += 1
        needed = {x: chosen.count(x) for x in set(chosen)}
        times = min(left[x] // n for x, n in needed.items())
        for x, n in needed.items():
            left[x] -= n * times
            if not left[x]:
                del left[x]
        found.append((chosen, times))
    return found


def slots(found: list[tuple[list[int], int]]) -> dict[int, np.ndarray]:
    """For each length, rows (first piece number, first sequence, offset) in order.

    Each row serves as many pieces as its combination has sequences, one a sequence.
    """
    taken: dict[int, int] = {}
    rows: dict[int, list] = {}
    first = 0
    for chosen, times in found:
        offset = 0
        for length in chosen:
            rows.setdefault(length, []).append((taken.get(length, 0), first, offset))
            taken[length] = taken.get(length, 0) + times
            offset += length
        first += times
    return {k: np.array(v, np.int64) for k, v in rows.items()}


def numbered(pieces: DataFrame, rows: int) -> DataFrame:
    """Add ``nth``: each piece's number from 0 among all of its length.

    Pieces are numbered within hash blocks, and each block starts after those before it, so
    a length that most pieces share is numbered by many tasks.
    """
    blocks = blocks_for(rows, ROWS_PER_BLOCK)
    dealt = pieces.withColumn("block", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(blocks)))
    sizes = dealt.groupBy("length", "block").agg(F.count(F.lit(1)).alias("size"))
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "block", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("first"))
    own = Window.partitionBy("length", "block").orderBy("doc_id", "piece", "ids_crc32", "start")
    return (
        dealt.withColumn("place", F.row_number().over(own) - 1)
        .join(starts, ["length", "block"])
        .select(*pieces.columns, (F.col("first") + F.col("place")).alias("nth"))
    )


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give each piece (columns of ``PIECES``) its sequence and its gapless place there."""
    pieces = save(pieces, "pieces")
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    where = pieces.sparkSession.sparkContext.broadcast(slots(plan(counts, capacity)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, nth = batch["length"].to_numpy(), batch["nth"].to_numpy()
            sequence, offset = np.zeros(len(nth), np.int64), np.zeros(len(nth), np.int64)
            order = np.argsort(length, kind="stable")
            for own in np.split(order, np.flatnonzero(np.diff(length[order])) + 1) if len(order) else []:
                rows = where.value[int(length[own[0]])]
                at = rows[np.searchsorted(rows[:, 0], nth[own], "right") - 1]
                sequence[own] = at[:, 1] + nth[own] - at[:, 0]
                offset[own] = at[:, 2]
            kept = [batch[c] for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(sequence), pa.array(offset)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    return numbered(pieces, sum(counts.values())).mapInArrow(place, PLACED)


def sequences(placed: DataFrame, pieces: DataFrame) -> DataFrame:
    """The packed sequences: ``sequence_id``, ``ids`` (little-endian 32-bit), ``doc_ids``.

    ``pieces`` are those of ``token_pieces(..., with_ids=True)`` over the same documents,
    whose ids must be unique. A sequence holds ``capacity`` ids at most, so rows stay small.
    """
    parts = placed.join(pieces.select("doc_id", "piece", "ids"), ["doc_id", "piece"])
    in_order = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return parts.groupBy("sequence_id").agg(in_order.alias("parts")).select(
        "sequence_id",
        F.aggregate("parts", F.lit(b""), lambda all_ids, x: F.concat(all_ids, x["ids"])).alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
    )


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Place every document in sequences of 2,048 tokens, using as few as the method can."""
    return pack(token_pieces(read(spark, base, "documents"), default_tokenizer()))
