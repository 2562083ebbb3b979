"""Tell the language of a text with one character language model per language.

Each model is an interpolated Kneser-Ney model over four characters. All models share sorted
arrays of n-gram hashes, with one log-probability per language beside each hash, so a text is
looked up once for all languages. The language with the lowest cross-entropy per character
wins. Learning takes a bounded sample: about ``TEXTS_PER_LANGUAGE`` different labelled texts of
each language, spread evenly by a hash of the text. Copies of a text count once.

A text is rejected if even its best language explains it badly: if its cross-entropy lies
above that of the language's own texts by more than ``TOLERANCE`` of their spread, where the
spread is measured on labelled texts and widens for short texts.

Nulls and odd rows: a null text, and one without a letter, gets ``und``, score 0 and is
rejected. So does every text if there is nothing to learn from. Rows with a null text or
label don't take part in learning. Repeated rows come back as often as they occur. Columns
other than those named are ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.tables import read

ORDER = 4
DISCOUNT = 0.75
TEXTS_PER_LANGUAGE = 2_000
TOLERANCE = 12.0
UNKNOWN = "und"
CHUNK = 1 << 18
# How many characters' worth of evidence a confidence counts at most.
EVIDENCE = 40
BLANK = 32
# An n-gram's hash holds 16 bits of each character, the last one lowest.
BITS = 16


class Level(NamedTuple):
    """Hashes of n-grams or contexts in order, and a log per language for each."""

    keys: np.ndarray
    logs: np.ndarray

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the ``wanted`` hashes, and which of them exist."""
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return at, self.keys[at] == wanted

    def missed(self, contexts: np.ndarray) -> np.ndarray:
        """What remains for a follower that was not seen: all of it after a new context."""
        at, known = self.find(contexts)
        return np.where(known[:, None], self.logs[at], 0)


class Model(NamedTuple):
    languages: list[str]
    grams: list[Level]  # of 1 to ORDER characters
    contexts: list[Level]  # what is left for unseen followers of 0 to ORDER - 1 characters
    unseen: float
    usual: np.ndarray  # mean, spread between texts and spread of one character, by language


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For each code point 16 bits of its lower-case letter, or a blank if it is no letter."""
    table = np.full(0x110000, BLANK, np.uint64)
    for code in range(0x110000):
        if chr(code).isalpha():
            table[code] = ord(chr(code).lower()[0]) & 0xFFFF
    return table


def characters(text: str | None) -> np.ndarray:
    """Lower-case letters of a text with one blank for each run of anything else.

    Empty if there is no letter; else it starts with the blanks that the first letter follows.
    """
    found = letters()[np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)]
    blank = found == BLANK
    if blank.all():
        return found[:0]
    keep = ~blank
    keep[1:] |= ~blank[:-1]
    return np.concatenate([np.full(ORDER - 1, BLANK, np.uint64), found[keep]])


def grams_of(chars: np.ndarray) -> np.ndarray:
    """Hash of each run of ``ORDER`` characters."""
    last = max(len(chars) - ORDER + 1, 0)
    total = np.zeros(last, np.uint64)
    for i in range(ORDER):
        total = total << np.uint64(BITS) | chars[i : i + last]
    return total


def ending(grams: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the last ``length`` characters of longer n-grams."""
    return grams & np.uint64((1 << BITS * length) - 1)


def without_last(grams: np.ndarray) -> np.ndarray:
    return grams >> np.uint64(BITS)


def gram_counts(labelled: DataFrame) -> DataFrame:
    """``lang``, the hash of each n-gram, and how often it occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = defaultdict(list)
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                texts[lang].append(grams_of(characters(text.as_py())))
            for lang, found in texts.items():
                grams, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(n), pa.string()), pa.array(grams.view(np.int64)), pa.array(n)], ["lang", "gram", "n"]
                )

    return labelled.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def kneser_ney(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> Model:
    """Models from each language's n-grams and their counts.

    A shorter n-gram counts once for each different character seen before it.
    """
    languages = sorted(counts)
    levels: list[list] = [[counts[lang] for lang in languages]]
    for length in range(ORDER - 1, 0, -1):
        levels.insert(0, [np.unique(ending(grams, length), return_counts=True) for grams, _ in levels[0]])
    model = Model(languages, [], [], 0.0, np.zeros((len(languages), 3)))
    for length, level in enumerate(levels, 1):
        keys = np.unique(np.concatenate([grams for grams, _ in level]))
        contexts = np.unique(without_last(keys))
        seen, left = np.zeros((len(keys), len(languages))), np.ones((len(contexts), len(languages)))
        for i, (grams, n) in enumerate(level):
            found, where = np.unique(without_last(grams), return_inverse=True)
            total = np.bincount(where, n)
            left[np.searchsorted(contexts, found), i] = DISCOUNT * np.bincount(where) / total
            seen[np.searchsorted(keys, grams), i] = (n - DISCOUNT) / total[where]
        if length == 1:
            model = model._replace(unseen=float(-np.log(len(keys) + 1)))
            shorter = np.full(1, model.unseen)
        else:
            shorter = model.grams[-1].logs[model.grams[-1].find(ending(keys, length - 1))[0]]
        logs = np.log(seen + left[np.searchsorted(contexts, without_last(keys))] * np.exp(shorter))
        model.grams.append(Level(keys, logs.astype(np.float32)))
        model.contexts.append(Level(contexts, np.log(left).astype(np.float32)))
    return model


def log_probabilities(model: Model, grams: np.ndarray) -> np.ndarray:
    """For the last character of each n-gram, its log-probability by language."""
    at, known = model.grams[-1].find(grams)
    total = model.grams[-1].logs[at]
    rest = np.flatnonzero(~known)
    total[rest] = model.contexts[-1].missed(without_last(grams[rest]))
    for length in range(ORDER - 1, 0, -1):
        own = ending(grams[rest], length)
        at, known = model.grams[length - 1].find(own)
        total[rest[known]] += model.grams[length - 1].logs[at[known]]
        rest, own = rest[~known], own[~known]
        if not len(rest):
            return total
        total[rest] += model.contexts[length - 1].missed(without_last(own))
    total[rest] += model.unseen
    return total


def entropies(model: Model, chars: np.ndarray) -> tuple[np.ndarray, float]:
    """Cross-entropy per character by language, and the best one's spread by character."""
    grams = grams_of(chars)
    sums, squares = np.zeros(len(model.languages)), 0.0
    for at in range(0, len(grams), CHUNK):
        logs = log_probabilities(model, grams[at : at + CHUNK])
        part = logs.sum(axis=0, dtype=np.float64)
        squares += float(np.square(logs[:, part.argmax()]).sum(dtype=np.float64))
        sums += part
    mean = sums / len(grams)
    return -mean, float(np.sqrt(max(squares / len(grams) - mean.max() ** 2, 0)))


def judged(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score``, ``entropy``, ``deviation`` and ``rejected``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            out = []
            for text in batch["text"]:
                chars = characters(text.as_py())
                if not len(chars) or not model.languages:
                    out.append((UNKNOWN, 0.0, None, None, True))
                    continue
                entropy, by_char = entropies(model, chars)
                best, n = int(entropy.argmin()), len(chars) - ORDER + 1
                score = 1 / np.exp((entropy[best] - entropy) * min(n, EVIDENCE)).sum()
                mean, between, usual = model.usual[best]
                over = float(entropy[best] - mean) / max(float(np.hypot(between, max(usual, by_char) / np.sqrt(n))), 1e-9)
                out.append((model.languages[best], float(score), float(entropy[best]), by_char, over > TOLERANCE))
            kinds = (pa.string(), pa.float64(), pa.float64(), pa.float64(), pa.bool_())
            columns = [pa.array([x[i] for x in out], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *columns], ["doc_id", "lang_pred", "score", "entropy", "deviation", "rejected"]
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        judge, "doc_id long, lang_pred string, score double, entropy double, deviation double, rejected boolean"
    )


def sample(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> DataFrame:
    """About ``per_language`` of each language's different texts, chosen by a hash; each comes once."""
    known = labelled.select(F.col("text").cast("string"), F.col("lang").cast("string"), F.xxhash64(F.col("text").cast("string")).alias("hash")).where(
        "text IS NOT NULL AND lang IS NOT NULL"
    )
    sizes = known.select("lang", "hash").distinct().groupBy("lang").agg((F.lit(float(per_language)) / F.count(F.lit(1))).alias("share"))
    place = F.pmod("hash", F.lit(1_000_003)) / 1_000_003
    drawn = known.join(F.broadcast(sizes), "lang").where(place < F.col("share"))
    return drawn.groupBy("lang", "hash").agg(F.min("text").alias("text")).select("text", "lang")


def learn(labelled: DataFrame) -> Model:
    """Models of the languages in ``lang`` from texts in ``text``, with their usual entropies."""
    texts = sample(labelled)
    rows = gram_counts(texts).toArrow()
    langs = np.array(rows["lang"].to_pylist(), object)
    grams, n = rows["gram"].to_numpy().view(np.uint64), rows["n"].to_numpy()
    if not len(n):
        return Model([], [], [], 0.0, np.zeros((0, 3)))
    model = kneser_ney({lang: (grams[langs == lang], n[langs == lang]) for lang in set(langs)})
    usual = (
        judged(texts.withColumn("doc_id", F.lit(0)), model)
        .where("entropy IS NOT NULL")
        .groupBy("lang_pred")
        .agg(F.percentile_approx("entropy", F.array(F.lit(0.5), F.lit(0.84))).alias("at"), F.avg("deviation").alias("by_char"))
        .collect()
    )
    for r in usual:
        model.usual[model.languages.index(r["lang_pred"])] = (r["at"][0], r["at"][1] - r["at"][0], r["by_char"])
    return model


def held_out(remainder: int, parts: int):
    """True for documents kept from learning: those whose hashed id leaves ``remainder``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == remainder


def identify(docs: DataFrame) -> DataFrame:
    """Judge all of ``docs`` with models of their own labelled texts, a quarter held out."""
    return judged(docs, learn(docs.where(~held_out(2, 4))))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Each document's language as told from its whole text, with a confidence."""
    return identify(read(spark, base, "documents")).select(
        "doc_id", held_out(2, 4).alias("held_out"), "lang_pred", "score", "entropy", "rejected"
    )
