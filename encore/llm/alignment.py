"""Align two tokenizers' tokens of the same text, and count which ids stand for each other.

Both id lists are cut where a token of each ends at the same byte. The ends of one list are keys
of a dictionary to their places in it; the keys that both dictionaries hold, in order, slice the
two lists into groups. The last tokens of a group end together: they are linked.

Linked ids end in the same bytes, so one is an ending of the other. A vocabulary has few of those:
the table of linked id pairs stays below the total length of all tokens, about a million rows,
whatever the corpus size. Only this table is collected and sent to all tasks.

Nulls and odd rows: a null or empty text, or one that a tokenizer doesn't give back byte for byte,
has no tokens, so its numbers are 0 and its ``groups`` are empty. Texts are taken whole, however long.
Repeated rows count each time. Other columns are ignored. An empty table gives an empty result.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from encore.llm.packing import BYTE_LETTERS
from encore.llm.tables import read, save

# How byte-level vocabularies of this kind split a text before they encode it.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Results are handed over after so many texts, since groups are longer than the texts.
ROWS_AT_ONCE = 256
GROUPED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links binary"


def byte_level_tokens(vocabulary: str) -> dict[bytes, int]:
    """The tokens of a byte-level vocabulary file with their ids, special ones apart; ids are in order of merging."""
    kept = json.loads(vocabulary)
    special = {x["id"] for x in kept["added_tokens"]}
    value = {letter: byte for byte, letter in enumerate(BYTE_LETTERS)}
    return {bytes(value[c] for c in token): i for token, i in kept["model"]["vocab"].items() if i not in special}


def names(size: int) -> np.ndarray:
    """Each id as text, followed by a comma, a stroke or a semicolon."""
    return np.array([[f"{i}{mark}" for mark in ",|;"] for i in range(size)], "S")


def ends(lengths: np.ndarray) -> dict[int, int]:
    """Where each token ends in the text, in bytes, with how many tokens end up to there."""
    return dict(zip(np.cumsum(lengths).tolist(), range(1, len(lengths) + 1), strict=True))


class Aligner:
    """The two tokenizers, with how many bytes each of their tokens stands for.

    Byte-level tokens always add up to the text. Pieces may not, so these are compared with it.
    """

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        ranks = byte_level_tokens(byte_level)
        self.a = Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=pieces)
        sizes = max(ranks.values()) + 1, self.b.get_piece_size()
        self.lengths_a = np.zeros(sizes[0], np.int64)
        self.lengths_a[list(ranks.values())] = [len(x) for x in ranks]
        written = [self.b.id_to_piece(i) for i in range(sizes[1])]
        self.tokens_b = [bytes([int(x[3:5], 16)]) if self.b.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(written)]
        self.lengths_b = np.array([len(x) for x in self.tokens_b])
        self.names_a, self.names_b = names(sizes[0]), names(sizes[1])
        self.kind = link_type(*sizes)

    def align(self, text: str) -> tuple[int, int, int, str, bytes]:
        """Number of ids in each vocabulary, of links, the groups as text and the links of a text."""
        b = self.b.encode(text)
        if b"".join([self.tokens_b[i] for i in b]) != (" " + text).encode():
            return 0, 0, 0, "", b""
        a, b = self.a.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64), np.array(b)
        ends_a, ends_b = ends(self.lengths_a[a]), ends(self.lengths_b[b])
        shared = sorted(ends_a.keys() & ends_b.keys())
        to_a, to_b = np.array([ends_a[x] for x in shared]), np.array([ends_b[x] for x in shared])
        links = a[to_a - 1] * len(self.tokens_b) + b[to_b - 1]
        return len(a), len(b), len(links), self.groups(a, b, to_a, to_b), links.astype(self.kind).tobytes()

    def groups(self, a: np.ndarray, b: np.ndarray, to_a: np.ndarray, to_b: np.ndarray) -> str:
        """``a1,a2|b1;a3|b2,b3``: the slices of both lists up to each place in ``to_a`` and ``to_b``."""
        mark_a, mark_b = np.zeros(len(a), int), np.zeros(len(b), int)
        mark_a[to_a - 1], mark_b[to_b - 1] = 1, 2
        before_a = np.repeat(np.concatenate([[0], to_b[:-1]]), np.diff(to_a, prepend=0))
        before_b = np.repeat(to_a, np.diff(to_b, prepend=0))
        out = np.empty(len(a) + len(b), max(self.names_a.dtype, self.names_b.dtype))
        out[np.arange(len(a)) + before_a] = self.names_a[a, mark_a]
        out[np.arange(len(b)) + before_b] = self.names_b[b, mark_b]
        return out.tobytes().replace(b"\0", b"")[:-1].decode()


def link_type(size_a: int, size_b: int) -> str:
    """The number type that holds every pair of ids as ``a * size_b + b``."""
    return "<u4" if size_a * size_b <= 2**32 else "<u8"


@lru_cache(maxsize=1)
def aligner(byte_level: str, pieces: bytes) -> Aligner:
    """One aligner per worker process, kept between its tasks."""
    return Aligner(byte_level, pieces)


def token_groups(docs: DataFrame, byte_level_file: str, pieces_file: str) -> DataFrame:
    """Each document's aligned groups, as ``a1,a2|b1;a3|b2,b3``, and its links (columns of ``GROUPED``).

    The text is encoded with a blank before it.
    """
    with open(byte_level_file, encoding="utf-8") as a, open(pieces_file, "rb") as b:
        files = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(*files.value)
        for batch in (whole.slice(at, ROWS_AT_ONCE) for whole in batches for at in range(0, len(whole), ROWS_AT_ONCE)):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                text = text.as_py()
                n_a, n_b, n, groups, links = both.align(text) if text else (0, 0, 0, "", b"")
                rows.append((doc_id, n_a, n_b, n, n, groups, links))
            types = [pa.int64()] * 5 + [pa.string(), pa.binary()]
            columns = [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(align, GROUPED)


def numbers(links: pa.Array, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(links.to_pylist()), kind)


def pair_counts(grouped: DataFrame, kind: str) -> DataFrame:
    """How many links of the corpus join each pair of ids: ``pair`` and ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, n = np.unique(numbers(batch["links"], kind), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(n)], ["pair", "n"])

    return grouped.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def with_link_counts(grouped: DataFrame, size_a: int, size_b: int) -> DataFrame:
    """Replace ``links`` by ``n_best`` and ``count_sum``; ``grouped`` is a written table.

    A link's count is that of its id pair in the whole corpus. ``n_best`` counts the links that no
    other partner of their second id outdoes, and ``count_sum`` adds up the counts of all links.
    """
    kind = link_type(size_a, size_b)
    counted = pair_counts(grouped, kind).orderBy("pair").toArrow()
    pairs, n = counted["pair"].to_numpy(), counted["n"].to_numpy()
    most = np.zeros(size_b, np.int64)
    np.maximum.at(most, pairs % size_b, n)
    shared = grouped.sparkSession.sparkContext.broadcast((pairs, n, n == most[pairs % size_b]))
    kept = [c for c in grouped.columns if c != "links"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = shared.value
        for batch in batches:
            at = np.searchsorted(pairs, numbers(batch["links"], kind).astype(np.int64))
            stops = np.cumsum(batch["n_links"].to_numpy())
            sums = [np.concatenate([[0], np.cumsum(x[at])]) for x in (best, n)]
            starts = np.concatenate([[0], stops])[:-1]
            new = [pa.array(x[stops] - x[starts], pa.int64()) for x in sums]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *new], [*kept, "n_best", "count_sum"])

    types = ", ".join(f"`{c}` {t}" for c, t in grouped.dtypes if c != "links")
    return grouped.mapInArrow(judge, f"{types}, n_best long, count_sum long")


def aligned_documents(spark: SparkSession, base: str) -> DataFrame:
    """Align every document's tokens in a byte-level and a piece vocabulary, with how usual its links are."""
    a, b = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    found = token_groups(read(spark, base, "documents"), a, b)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.encode("groups", "UTF-8"), 256)).alias("groups_sha256")
    grouped = save(found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "links"), "aligned")
    with open(a, encoding="utf-8") as f:
        size_a = max(byte_level_tokens(f.read()).values()) + 1
    return with_link_counts(grouped, size_a, SentencePieceProcessor(model_file=b).get_piece_size()).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
