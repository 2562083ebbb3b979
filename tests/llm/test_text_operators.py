"""Packing, near-copies, fingerprints, scores and languages of small texts made up here."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from encore.llm import fingerprints, language_id, mixing, near_duplicates, packing, text_scores
from encore.llm.shingles import WordHashes, shingle_set
from encore.llm.tables import save

SCHEMA = "doc_id long, text string, lang string, source string, block string, word string"
SYLLABLES = {"aa": ["ka", "to", "mi", "ru", "sen"], "bb": ["blo", "grü", "sch", "wend", "tz"]}


def made_up(lang: str, words: int, seed: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=pick.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None, str | None, str | None]]:
    rows = [(i, "\n".join(made_up(lang, 40, 9 * i + k) for k in range(4)), lang, f"s{i % 3}") for i in range(1, 31) for lang in [("aa", "bb")[i % 2]]]
    original = rows[0][1]
    rows += [(100 + i, original.replace(original.split()[7 * i], "new", 1), "bb", "s0") for i in range(4)]
    rows += [(110, original, "bb", "s0"), (111, original, None, None), (112, None, "aa", "s1"), (113, "", None, "s1")]
    rows += [(114, "one two", "aa", None), (115, "  \n ", "aa", "s2"), (116, "?! 12", "bb", "s2"), (117, made_up("aa", 9000, 5), "aa", "s2")]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(*row, "x", "y") for row in texts], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_pieces_hold_the_tokenizer_ids_and_fill_sequences(docs, texts, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    pieces = packing.token_pieces(docs, packing.default_tokenizer(), capacity=512, with_ids=True)
    placed = packing.pack(pieces.drop("ids"), capacity=512)
    ids = {(r.doc_id, r.piece): np.frombuffer(r.ids, "<u4").tolist() for r in pieces.collect()}
    for doc_id, text, *_ in texts:
        whole = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert sum((ids[k] for k in sorted(ids) if k[0] == doc_id), []) == whole
    bins: dict[int, list] = {}
    for r in placed.collect():
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in bins.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 512
    over_half = sum(len(x) > 256 for x in ids.values())  # no two of these fit together
    assert len(bins) <= max(math.ceil(sum(map(len, ids.values())) / 512), over_half) + 1
    packed = packing.sequences(placed, pieces).collect()
    assert sum(len(r.ids) for r in packed) == 4 * sum(map(len, ids.values()))
    assert packing.pack(packing.token_pieces(empty, packing.default_tokenizer())).count() == 0


def test_words_share_encodings_without_changing_them():
    from tokenizers import Tokenizer

    with open(packing.default_tokenizer(), encoding="utf-8") as f:
        words = packing.WordIds(f.read())
    plain = Tokenizer.from_file(packing.default_tokenizer())
    odd = ["The end.,", "don't DON'T 'S", "á. e,̀x", "x\x1cy z w", "İstanbul ΣΑΣ.", "<|endoftext|> <|ENDOFTEXT|>", "12.5, a..b ,,", "\U0001f600.", "\r\n\t", "Élève ÜBER ñandú ßſ ĳŉǅ Ǆ e\u0301te ªº", "ÿĀİıŁ."]
    for text in odd:
        assert np.frombuffer(words.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_fullest_matches_trying_every_combination():
    pick = random.Random(3)
    for _ in range(200):
        lengths = [pick.randint(1, 20) for _ in range(8)]
        room = pick.randint(1, 60)
        best = max(sum(c) for n in range(9) for c in combinations(lengths, n) if sum(c) <= room)
        chosen = packing.fullest({x: lengths.count(x) for x in lengths}, room)
        assert sum(chosen) == best and all(chosen.count(x) <= lengths.count(x) for x in chosen)


def test_near_copies_match_comparing_all_pairs(docs, texts, empty, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 2)  # so that even these few copies span blocks
    words = WordHashes()
    sets = {doc_id: set(shingle_set(text, words).tolist()) for doc_id, text, *_ in texts}
    links = {i: 0 for i in sets}
    root = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            root = {k: min(root[a], root[b]) if v in (root[a], root[b]) else v for k, v in root.items()}
    found = {r.doc_id: (r.class_id, r.links) for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {i: (root[i], links[i]) for i in sets}
    assert near_duplicates.near_duplicates(empty).count() == 0
    repeated = near_duplicates.shingle_sets(docs.select("doc_id", "text").union(docs.select("doc_id", "text")))
    assert sorted(r.doc_id for r in repeated.select("doc_id").collect()) == sorted(sets)


def test_fingerprint_likeness_matches_shared_paragraphs(docs, texts, empty):
    text = {doc_id: t or "" for doc_id, t, *_ in texts}
    order = sorted(text, reverse=True)

    def shared(a: str, b: str) -> float:
        x, y = ({p for p in t.split("\n") if p.strip(" ")} for t in (a, b))
        return len(x & y) / len(x | y) if x | y else 1.0

    rows = {r.doc_id: r for r in fingerprints.compared(docs).collect()}
    assert sorted(rows, reverse=True) == order
    for doc_id, after in zip(order, order[1:] + order[:1]):
        cut = len(text[doc_id]) // 3
        edited = text[doc_id][: len(text[doc_id]) - cut] + text[after][:cut]
        assert rows[doc_id].near_edited == pytest.approx(shared(text[doc_id], edited))
        assert rows[doc_id].near_next == pytest.approx(shared(text[doc_id], text[after]))
        assert rows[doc_id].n_chars == len(text[doc_id])
        assert rows[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert rows[110].fingerprint == rows[111].fingerprint == rows[1].fingerprint
    assert len({r.fingerprint for r in rows.values()}) == len(set(text.values()))
    assert fingerprints.compared(empty).count() == 0


def test_stored_fingerprints_of_long_texts_are_compared_without_the_texts(spark):
    """Lines are numbers made up here; the versions differ in 3 of 100,000 and have other group counts at 2,049."""
    long, short = [f"line {i}" for i in range(100_000)], [f"line {i}" for i in range(2_048)]
    pairs = [(long, long[3:]), (short, [*short, "one more"]), (["a"], ["b"]), ([], []), (short, long)]
    rows = spark.createDataFrame([(i, "\n".join(a), "\n".join(b)) for i, (a, b) in enumerate(pairs)], "i int, a string, b string")
    digests = rows.select("i", *[fingerprints.paragraphs(F.col(c)).alias(c) for c in "ab"])
    stored = save(digests.select("*", *[fingerprints.written(F.lit(""), fingerprints.sketches(F.col(c))).alias(f"{c}_print") for c in "ab"]), "prints")
    told = fingerprints.likeness(*[fingerprints.parsed(F.col(f"{c}_print")) for c in "ab"])
    whole = fingerprints.likeness_of_sets(F.col("a"), F.col("b"))
    found = {r.i: (r.told, r.whole) for r in stored.select("i", told.alias("told"), whole.alias("whole")).collect()}
    wanted = [len({*a} & {*b}) / len({*a} | {*b}) if a or b else 1.0 for a, b in pairs]
    assert [found[i][1] for i in range(5)] == pytest.approx(wanted)
    assert [found[i][0] for i in range(4)] == pytest.approx(wanted[:4])
    assert found[4][0] is None


def test_languages_of_held_out_texts(docs, texts, empty):
    known = docs.where("doc_id < 20")
    found = {r.doc_id: r for r in language_id.judged(docs, language_id.learn(known)).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang, _ in texts if 20 <= i <= 110 or i == 117)
    assert all(found[i].lang_pred == "und" and found[i].score == 0 and found[i].rejected for i in (112, 113, 115, 116))
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language_id.identify(empty).count() == 0
    assert {r.lang_pred for r in language_id.judged(docs, language_id.learn(empty)).collect()} == {"und"}


def test_copies_do_not_crowd_out_other_texts_of_a_language(spark):
    copies = spark.range(5000).select(F.lit("the same").alias("text"), F.lit("aa").alias("lang"))
    others = spark.createDataFrame([(made_up("aa", 9, i), "aa") for i in range(60)], "text string, lang string")
    drawn = [r.text for r in language_id.sample(copies.union(others), per_language=40).collect()]
    assert len(set(drawn)) == len(drawn) and 25 <= len(drawn) <= 55


def test_character_models_give_probabilities():
    chars = language_id.characters("tomato tomorrow total")
    grams, n = np.unique(language_id.grams_of(chars), return_counts=True)
    model = language_id.kneser_ney({"x": (grams, n)})
    followers = np.append(model.grams[0].keys, np.uint64(9999))  # all known characters and a new one
    for context in ("tom", "mor", "xyz", "   "):
        start = language_id.grams_of(np.array([ord(c) for c in context + " "], np.uint64)) >> np.uint64(16) << np.uint64(16)
        assert np.exp(language_id.log_probabilities(model, start | followers)).sum() == pytest.approx(1, abs=1e-4)


def test_byte_model_is_a_distribution():
    runs = np.concatenate([text_scores.runs_of(t) for t in (b"abracadabra the cat sat on the mat", b"abba")])
    levels = [np.unique(text_scores.shorter(runs, k), return_counts=True) for k in range(1, text_scores.LONGEST + 2)]
    model = text_scores.trie([(g, n.astype(float)) for g, n in levels])
    for context in (b"\0\0abr", b"xxxxx", b"n the", b" zthe", b"\0\0\0\0\0"):
        nexts = np.array([int.from_bytes(context + bytes([x]), "big") for x in range(256)], np.uint64)
        assert np.exp(text_scores.log_probabilities(model, nexts)).sum() == pytest.approx(1)


def test_byte_scores_match_one_model_of_all_texts(docs, texts):
    own = {i: text_scores.runs_of((t or "").encode().lower()) for i, t, *_ in texts}
    learnt = np.concatenate([runs for i, runs in own.items() if i % 5])
    levels = [np.unique(text_scores.shorter(learnt, k), return_counts=True) for k in range(1, text_scores.LONGEST + 2)]
    model = text_scores.trie([(g, n.astype(float)) for g, n in levels])
    for r in text_scores.scored(docs, F.col("doc_id") % 5 == 0).collect():
        assert r.score == pytest.approx(text_scores.log_probabilities(model, own[r.doc_id]).sum() / math.log(10), rel=1e-5)


def test_a_passage_seen_once_is_known_in_a_large_corpus(spark):
    passage = "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyz", k=400))
    filler = spark.range(2, 8).select(F.col("id").alias("doc_id"), F.expr("repeat('0123456789', 600000)").alias("text"))
    rows = spark.createDataFrame([(0, passage), (1, passage)], "doc_id long, text string").union(filler)
    score = {r.doc_id: r.score for r in text_scores.scored(rows, F.col("doc_id") == 0).where("doc_id < 2").collect()}
    assert score[0] == score[1] > -0.6 * len(passage)


def test_word_scores_match_plain_counting(docs, texts, empty):
    held = F.col("doc_id") % 5 == 0
    words = {i: (t or "").lower().split() + [None] for i, t, *_ in texts}
    learnt = [w for i, own in words.items() if i % 5 for w in own]
    size = len(learnt) + len(set(learnt)) + 1
    rows = text_scores.scored(docs, held).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = sum(math.log10((learnt.count(w) + 1) / size) for w in words[r.doc_id]) if len(words[r.doc_id]) < 1000 else r.base_score
        assert r.base_score == pytest.approx(want) and r.n_tokens == len(words[r.doc_id]) and r.score < 0
        assert r.train_tokens == len(learnt)
    assert text_scores.scored(empty, held).count() == 0


def test_mix_keeps_all_and_stays_within_the_limit(docs, texts, empty):
    rows = mixing.mixed(docs, max_repeats=2.0).collect()
    assert {r.doc_id for r in rows} == {i for i, *_ in texts}
    assert max(r["pass"] for r in rows) == 2 and all(0 <= r.position < 1 for r in rows)
    weight = {r.source: r.weight for r in rows}
    total = {s: sum(r.tokens for r in rows if r.source == s and r["pass"] == 1) for s in weight}
    assert sum(weight.values()) == pytest.approx(1)
    repeats = [weight[s] / total[s] for s in weight]
    assert max(repeats) / min(repeats) == pytest.approx(2, rel=1e-4)
    even = {r.source: r.weight for r in mixing.mixed(docs, min_entropy=math.log(len(weight))).collect()}
    assert max(even.values()) == pytest.approx(min(even.values()), rel=1e-3)
    assert mixing.mixed(empty).count() == 0
    assert mixing.repeated(docs).columns == docs.columns


def test_stages_keep_texts_without_ids_and_one_row_of_each_group(spark):
    texts = {i: made_up("aa", 60, i) for i in range(40)}
    rows = [(i, t, "aa") for i, t in texts.items()] + [(3, texts[3], "aa")] * 3 + [(7, texts[3], "aa"), (7, made_up("aa", 60, 98), "aa")]
    rows += [(None, made_up("aa", 60, 99), "aa"), (None, texts[5], "aa"), (None, None, "aa")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.in_known_languages(spark, table, "")
    assert sorted(map(str, kept.collect())) == sorted(map(str, table.where("text IS NOT NULL").collect()))
    once = [(r.doc_id, r.text) for r in corpus_pipeline.one_of_each_group(spark, kept, "").collect()]
    assert sorted(once, key=str) == sorted([*texts.items(), (7, made_up("aa", 60, 98)), (None, made_up("aa", 60, 99))], key=str)


def test_pipeline_carries_rows_without_ids_through_every_stage(spark, tmp_path):
    """Texts are made up. A third of the rows have no id, some ids are shared, and one source is small."""
    rows = [(None if i % 3 == 0 else i // 2, made_up(("aa", "bb")[i % 2], 60, i), ("aa", "bb")[i % 2], "small" if i % 10 == 1 else "large") for i in range(120)]
    rows += [rows[0]] * 3 + [(None, None, None, "large"), (7, "", "aa", None)]
    docs = spark.createDataFrame([(*r, None if r[1] is None else len(r[1])) for r in rows], "doc_id long, text string, lang string, source string, n_chars int")
    for _, stage in corpus_pipeline.STAGES[:2]:
        docs = save(stage(spark, docs, ""), "stage")
    kept = Counter((r.doc_id, r.text) for r in docs.collect())
    assert set(kept.values()) == {1} and len(kept) == 120
    mixed_docs = save(corpus_pipeline.STAGES[2][1](spark, docs, ""), "stage")
    used = Counter((r.doc_id, r.text, r.source) for r in mixed_docs.collect())
    assert {(i, text) for i, text, _ in used} == set(kept)
    assert {n for (*_, source), n in used.items() if source == "large"} == {1}
    assert max(n for (*_, source), n in used.items() if source == "small") > 1
    packed = corpus_pipeline.STAGES[3][1](spark, mixed_docs, "")
    assert packed.where("piece = 0").count() == used.total()
    docs.where("false").write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
