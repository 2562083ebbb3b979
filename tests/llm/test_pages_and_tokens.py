"""Token alignment, page texts and whitened vectors of small tables made up here."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from encore.llm import alignment, pages, whitening
from encore.llm.tables import save

A = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
B = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def compared(text: str) -> tuple[list, list]:
    """Groups and links of a text, by comparing all pairs of token ends."""
    first, second = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    first.encode_special_tokens = True
    a, b = first.encode(" " + text, add_special_tokens=False), second.encode(text)
    value = {token: piece for piece, token in alignment.byte_level_tokens(open(A, encoding="utf-8").read()).items()}
    pieces = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
    tokens = [value[i] for i in a.ids]
    if not text or b"".join(tokens) != b"".join(pieces) or b"".join(tokens).decode() != " " + text:
        return [], []
    groups, links, from_a, from_b = [], [], 0, 0
    for i in range(len(tokens)):
        for j in range(len(pieces)):
            if sum(map(len, tokens[: i + 1])) == sum(map(len, pieces[: j + 1])):
                groups.append(",".join(map(str, a.ids[from_a : i + 1])) + "|" + ",".join(map(str, b[from_b : j + 1])))
                links.append((a.ids[i], b[j]))
                from_a, from_b = i + 1, j + 1
    return groups, links


def test_groups_and_link_counts_equal_a_comparison_of_all_ends(spark):
    pick = random.Random(4)
    bits = ["the ", "ing", " a", "é", "日本", "😀", "\n", "  ", "\t", "don't", "1234", "...", "<|endoftext|>", "</s>", "\r\n", "\x00", "ﬁ"]
    texts = ["".join(pick.choices(bits, k=12)) for _ in range(60)] + ["the end", "the end", "", None, "a ▁ b", "the " * 300]
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(None, "the end", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, groups string")
    grouped = save(alignment.token_groups(docs, A, B), "groups")
    found = {r.doc_id: r for r in alignment.with_link_counts(grouped, 50256, 32000).collect()}
    want = {i: compared(text or "") for i, text, _ in rows}
    count: dict[tuple, int] = {}
    for _, links in want.values():
        for link in links:
            count[link] = count.get(link, 0) + 1
    most = {b: max(n for (_, other), n in count.items() if other == b) for _, b in count}
    assert len(found) == len(rows)
    for i, (groups, links) in want.items():
        r = found[i]
        assert r.groups == ";".join(groups)
        assert (r.n_groups, r.n_links, r.count_sum) == (len(groups), len(links), sum(count[x] for x in links))
        assert r.n_best == sum(count[x] == most[x[1]] for x in links)
    assert found[62].n_a == found[63].n_b == found[64].n_links == 0
    empty = save(alignment.token_groups(docs.where("false"), A, B), "groups")
    assert alignment.with_link_counts(empty, 50256, 32000).count() == 0


def page(body: str) -> str:
    return f"<!DOCTYPE html><html><head><title>t</title><script>var x = '<p>no</p>';</script></head><body class='has-sidebar'>{body}</body></html>"


def test_marked_articles_lose_what_stands_beside_them(spark):
    article = (
        "<header>Site</header><nav><a href=/>Home</a></nav><main><h1>Big &amp; <i>new</i></h1><article><header>By me</header><p>One\n  two<br>three<p>Four &eacute;"
        "<div class='cookie-notice'>We use cookies</div><form><input name=q>Search</form><ul><li>five<li><a href=x>six</a></ul></article>"
        "<section id=comments><article class=comment><p>First!</p></article></section></main><aside>More</aside><footer>&copy; me</footer>"
    )
    rows = [
        (1, "http://a.test/1", page(article)), (1, "http://a.test/1", page(article)), (2, "http://a.test/2", None), (3, "http://a.test/3", ""),
        (4, None, "no tags &lt;here&gt;"), (5, "http://b.test/", "<div>" * 3000 + "deep <b>text"), (None, "http://b.test/2", "<article>" + "<p>long text" * 5000),
    ]
    table = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, host string")
    found = pages.extracted(table).collect()
    assert len(found) == len(rows)
    texts = {r.page_id: r.text for r in found}
    assert texts[1] == "\n\n".join(["Big & new", "By me", "One two three", "Four é", "five", "six"])
    assert texts[2] == texts[3] == ""
    assert (texts[4], texts[5]) == ("no tags <here>", "deep text")
    assert texts[None] == "\n\n".join(["long text"] * 5000)
    assert pages.extracted(table.where("false")).count() == 0


def test_texts_that_all_pages_of_a_host_share_are_its_template(spark):
    """These made-up pages mark nothing: only comparison tells the frame from the article."""
    pick = random.Random(2)

    def words(n: int) -> str:
        return " ".join("".join(pick.choices("abcdefg", k=5)) for _ in range(n))

    rows, want = [], {}
    for i in range(12):
        blocks = [words(8) for _ in range(1 + i % 5)]
        if i % 4 == 1:
            blocks = want[0].split("\n\n")  # copies of an article are no template
        want[i] = "\n\n".join(blocks)
        inner = "".join(f"<p>{b}</p>" for b in blocks)
        late = "<p>Read on below</p>" if i % 2 else ""
        rows.append((i, f"http://c.test/{i}", page(f"<div><div>The Daily Text</div><table><tr><td><a>{words(1)}</a></table></div><div>{inner}{late}<div>All rights kept</div></div>")))
    found = {r.page_id: r.text for r in pages.extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i, text in want.items():
        assert found[i].removesuffix("\n\nRead on below") == text


@pytest.mark.parametrize("dependent", [False, True])
def test_whitened_vectors_equal_a_direct_decomposition(spark, dependent):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(400, 6)) * [5, 3, 2, 1, 0.5, 0.2]).astype(np.float32)
    if dependent:
        vectors[:, 5] = 0.25
        vectors[:, 4] = vectors[:, 0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, vectors[0].tolist()) for i in range(300)]
    odd = [(2000, None), (2001, []), (2002, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (2003, [float("nan")] * 6), (2004, [float("inf")] * 6), (2005, [1.0, 2.0])]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<float>, x string")
    found = whitening.whiten(table).collect()
    x = np.floor(vectors.astype(float) * 256).astype(int)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, turned = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert len(found) == 4 * len(rows)
    got = {(r.vec_id, r.component): r for r in found}
    for k in range(1, 5):
        want = (x - sums / n) @ turned[:, -k] / np.sqrt(values[-k])
        own = np.array([got[i, k].whitened for i in range(len(x))])
        assert np.allclose(own * np.sign(own[0] * want[0]), want, atol=1e-8)
        assert got[0, k].explained == pytest.approx(values[-k] / values.sum())
        assert got[1000, k].whitened == got[0, k].whitened
    assert all(got[i, 1].deviation == int(((n * x[i] - sums) ** 2).sum()) for i in range(len(x)))
    assert {r.n for r in found} == {n} and max(r.identity_error for r in found) < 1e-4


def test_vectors_that_do_not_differ_have_no_components(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whitening.whiten(table).count() == whitening.whiten(table.where("false")).count() == 0
    big = spark.createDataFrame([(1, [1e7, 2.0]), (2, [1e6, 3.0]), (3, [0.0, 0.0])], "vec_id long, embedding array<double>")
    assert None in {r.deviation for r in whitening.whiten(big).collect()}
