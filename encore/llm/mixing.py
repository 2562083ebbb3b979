"""Mix document sources: even out their shares by a temperature, within a repetition limit.

Source ``s`` with share ``p`` of all tokens gets weight ``p ** e`` over the sum of these. At
exponent 1 the mix is that of the corpus; at 0 all sources weigh the same, and small ones
repeat often. Bisection finds the lowest exponent that keeps repetition within the limit, or
the highest that reaches a wanted entropy. The token budget lets the least repeated source
pass exactly once, so no document is lost; the others repeat.

Each source's documents lie in hash blocks, permuted within each block. A source passes over
them again and again until its part of the budget is used up. ``position`` runs from 0 to 1
over each source's part: read in its order, every stretch of the result has the wanted mix.
Blocks start after the tokens of those before them, so a large source is dealt to many tasks.

Nulls and odd rows: a null source is a source of its own. A text's tokens are its runs of
non-blanks plus one for its end, so null and empty texts count one. Repeated rows are placed
one by one. Columns other than ``doc_id``, ``text`` and ``source`` are ignored. An empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from encore.llm.tables import blocks_for, read, save

MAX_REPEATS = 1.5
ROWS_PER_BLOCK = 100_000
SECTIONS = 32
ROUNDS = 5


def token_count(text: Column) -> Column:
    """Runs of non-blanks, plus one for the end of the text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)) + 1


def measured(shares: DataFrame, exponents: list[float]) -> list:
    """Entropy (in nats) and the most repeats of a source at each exponent, in their order."""
    power = F.pow("share", "e")
    return (
        shares.select("share", F.explode(F.array(*map(F.lit, exponents))).alias("e"))
        .groupBy("e")
        .agg(
            (F.log(F.sum(power)) - F.sum(power * F.col("e") * F.log("share")) / F.sum(power)).alias("entropy"),
            F.pow(F.max("share") / F.min("share"), F.lit(1.0) - F.first("e")).alias("repeats"),
        )
        .orderBy("e")
        .collect()
    )


def bisected(shares: DataFrame, low_fits: bool, fits: Callable) -> float:
    """The last exponent from 0 to 1 on the side that ``fits``, to within 1e-7.

    ``low_fits`` says that exponents up to the wanted one fit; else those from it on do. Each
    round measures many exponents at once and goes on between the two around the change.
    """
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        tried = [low + (high - low) * i / SECTIONS for i in range(SECTIONS + 1)]
        good = [e for e, m in zip(tried, measured(shares, tried), strict=False) if fits(m)]
        if not good:
            return low if low_fits else high
        best = max(good) if low_fits else min(good)
        at = tried.index(best)
        if at == (SECTIONS if low_fits else 0):
            return best
        low, high = (best, tried[at + 1]) if low_fits else (tried[at - 1], best)
    return low if low_fits else high


def exponent_for(shares: DataFrame, max_repeats: float, min_entropy: float | None = None) -> float:
    if min_entropy is not None:
        return bisected(shares, True, lambda m: m["entropy"] >= min_entropy - 1e-12)
    return bisected(shares, False, lambda m: m["repeats"] <= max_repeats * (1 + 1e-12))


def mixed(docs: DataFrame, max_repeats: float = MAX_REPEATS, min_entropy: float | None = None) -> DataFrame:
    """One row per use of a document: ``doc_id``, ``source``, ``tokens``, ``weight``, ``pass``, ``position``.

    With ``min_entropy`` (in nats) the mix reaches that entropy, or the evenest there is,
    whatever repetition it takes.
    """
    sized = save(
        docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), token_count(F.col("text")).cast("long").alias("tokens")),
        "sizes",
    )
    sources = sized.groupBy("source").agg(F.sum("tokens").alias("total"), F.count(F.lit(1)).alias("rows"))
    sources = save(sources, "sources")
    whole = sources.agg(F.sum("total").alias("tokens"), F.sum("rows").alias("rows"), F.max("total").alias("largest")).first()
    if not whole["rows"]:
        return sized.select("doc_id", "source", "tokens", *(F.lit(None).cast(t).alias(c) for c, t in (("weight", "double"), ("pass", "long"), ("position", "double"))))
    shares = sources.select((F.col("total") / F.lit(whole["tokens"])).alias("share"))
    e = exponent_for(shares, max_repeats, min_entropy)
    parts = shares.agg(F.sum(F.pow("share", F.lit(e)))).first()[0]
    weighted = sources.select(
        F.col("source").alias("own"), "total",
        (F.pow(F.col("total") / whole["tokens"], F.lit(e)) / parts).alias("weight"),
        (F.col("total") * F.pow(F.col("total") / whole["largest"], F.lit(e - 1))).alias("budget"),
    )
    blocks = blocks_for(whole["rows"], ROWS_PER_BLOCK)
    dealt = sized.withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(blocks)))
    before = Window.partitionBy("own").orderBy("of").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(F.col("source").alias("own"), F.col("block").alias("of"))
        .agg(F.sum("tokens").alias("size"))
        .select("own", "of", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("first"))
        .join(weighted.withColumnRenamed("own", "name"), F.expr("own <=> name"))
        .drop("name")
    )
    within = Window.partitionBy("source", "block").orderBy(F.xxhash64("doc_id", F.lit(2)), "doc_id", "tokens")
    start = F.col("first") + F.col("after") - F.col("tokens")
    passes = F.greatest(F.ceil((F.col("budget") * (1 - 1e-12) - start) / F.col("total")), F.lit(1))
    return (
        dealt.withColumn("after", F.sum("tokens").over(within.rowsBetween(Window.unboundedPreceding, 0)))
        .join(starts, F.expr("source <=> own AND block = of"))
        .select("doc_id", "source", "tokens", "weight", "total", "budget", start.alias("start"), F.explode(F.sequence(F.lit(1), passes)).alias("pass"))
        .select("doc_id", "source", "tokens", "weight", "pass", ((F.col("start") + (F.col("pass") - 1) * F.col("total")) / F.col("budget")).alias("position"))
    )


def repeated(docs: DataFrame, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """``docs`` with all columns, each document as often as the mix uses it.

    Rows without an id, or with the same one, are told apart by their texts and sources.
    """
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text", "source"))
    uses = mixed(rows.withColumn("doc_id", F.col("_row")), max_repeats).groupBy(F.col("doc_id").alias("_row")).agg(F.max("pass").alias("_uses"))
    return rows.join(uses, "_row").select(*docs.columns, F.explode(F.sequence(F.lit(1), "_uses")).alias("_use")).select(docs.columns)


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """The training order of all documents, with small sources repeated up to the limit."""
    return mixed(read(spark, base, "documents"))


