"""Fingerprint texts so that two versions show how many paragraphs they share.

A fingerprint is an invertible Bloom lookup sketch. Each paragraph's digest is added to one
cell in each of three rows: the cell counts digests and keeps the exclusive or of them.
Subtracting two sketches cancels all common paragraphs. A cell that one digest is left in gives
it away, which the checksum inside the digest confirms; taking it out of its other cells uncovers
more, until all that differ are found. Digests are first dealt to groups of bounded size with a
sketch each, so fingerprints and the work on them grow with the length of the texts.

Fingerprints can be stored and compared later, see ``parsed`` and ``likeness``. Where two texts
differ in more than their fingerprints can tell, larger sketches of both are compared.

Likeness is the share of common paragraphs among all of both texts; two empty texts are alike.
Nulls and odd rows: a null text is an empty one, with no paragraph. Blank lines don't count,
and a repeated paragraph counts once. Rows without a ``doc_id`` are left out; of rows with the
same one the first text in order counts. Columns other than ``doc_id`` and ``text`` are ignored.
An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from encore.llm.tables import read, save

ROWS = 3
PER_GROUP = 8
# Cells in each row of a group's sketch: the size in fingerprints, then those tried after a failure.
WIDTH = 12
LARGER = (32, 96)
ROUNDS = 8
CHECK_BITS = 16


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def checksum(digest: Column) -> Column:
    return F.pmod(F.xxhash64(F.shiftright(digest, CHECK_BITS)), F.lit(1 << CHECK_BITS))


def paragraphs(text: Column) -> Column:
    """Digests of a text's different paragraphs; their last bits are a checksum of the others."""
    lines = F.filter(F.split(text, "\n"), lambda x: F.trim(x) != "")
    hashes = F.transform(lines, lambda x: F.xxhash64(x))
    return F.array_distinct(F.transform(hashes, lambda h: h - F.pmod(h, F.lit(1 << CHECK_BITS)) + checksum(h)))


def halvings(digests: Column) -> Column:
    """How often a set must be halved to leave about ``PER_GROUP`` digests in a group."""
    return F.greatest(F.lit(0), F.ceil(F.log2(F.size(digests) / PER_GROUP)).cast("int"))


def dealt(digests: Column, times: Column) -> Column:
    """Digests in 2 ^ ``times`` groups; each further halving splits every group in two."""

    def halve(groups: Column, level: Column) -> Column:
        sides = [lambda d: F.pmod(F.xxhash64(d, level), F.lit(2)) == 0, lambda d: F.pmod(F.xxhash64(d, level), F.lit(2)) == 1]
        return F.flatten(F.transform(groups, lambda g: F.array(*[F.filter(g, side) for side in sides])))

    return F.when(times == 0, F.array(digests)).otherwise(F.aggregate(F.sequence(F.lit(1), times), F.array(digests), halve))


def with_places(digest: Column, sign: Column, width: int) -> Column:
    """A digest (``x``) that counts ``n``, and its cell in each row; rows go by different bits."""
    places = [(F.pmod(F.shiftrightunsigned(digest, CHECK_BITS * (row + 1)), F.lit(width)) + row * width).cast("int") for row in range(ROWS)]
    return F.struct(sign.alias("n"), digest.alias("x"), *[place.alias(f"row{row}") for row, place in enumerate(places)])


def added(cell: Column, digests: Column, at: Column, sign: int) -> Column:
    """A cell, number ``at``, with those of the ``digests`` that belong there put in or taken out."""
    own = F.filter(digests, lambda d: (d["row0"] == at) | (d["row1"] == at) | (d["row2"] == at))
    return F.aggregate(
        own, cell, lambda c, d: F.struct((c["n"] + sign * d["n"]).alias("n"), c["x"].bitwiseXOR(d["x"]).alias("x"))
    )


def sketch(digests: Column, width: int) -> Column:
    """Cells with the number of their digests (``n``) and the exclusive or of these (``x``)."""
    nothing = F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("x"))
    return let(
        F.transform(digests, lambda d: with_places(d, F.lit(1), width)),
        lambda own: F.transform(F.sequence(F.lit(0), F.lit(ROWS * width - 1)), lambda at: added(nothing, own, at, 1)),
    )


def combined(left: Column, right: Column, sign: int) -> Column:
    """The sum (``sign`` 1) or difference (-1) of two sketches."""
    return F.zip_with(
        left, right, lambda a, b: F.struct((a["n"] + sign * b["n"]).alias("n"), a["x"].bitwiseXOR(b["x"]).alias("x"))
    )


def peeled(left: Column, right: Column, width: int) -> Column:
    """How many digests are in one of two sketches only; null if some stay hidden."""

    def alone(cells: Column) -> Column:
        """Digests that are the only one in a cell, with the side they come from."""
        sure = F.filter(cells, lambda c: (F.abs(c["n"]) == 1) & (checksum(c["x"]) == F.pmod(c["x"], F.lit(1 << CHECK_BITS))))
        return F.array_distinct(F.transform(sure, lambda c: with_places(c["x"], c["n"], width)))

    def step(state: Column, _: Column) -> Column:
        return let(
            alone(state["cells"]),
            lambda gone: F.when(F.size(gone) == 0, state).otherwise(
                F.struct(
                    F.transform(state["cells"], lambda c, at: added(c, gone, at, -1)).alias("cells"),
                    (state["found"] + F.size(gone)).alias("found"),
                )
            ),
        )

    start = F.struct(combined(left, right, -1).alias("cells"), F.lit(0).alias("found"))
    return let(
        F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step),
        lambda end: F.when(F.forall(end["cells"], lambda c: (c["n"] == 0) & (c["x"] == 0)), end["found"]),
    )


def total(numbers: Column) -> Column:
    """Their sum; null if one is null."""
    return F.aggregate(numbers, F.lit(0), lambda a, b: a + b)


def share(sizes: Column, different: Column) -> Column:
    """Common digests among all of two sets with ``sizes`` digests together."""
    return F.when(sizes == 0, F.lit(1.0)).otherwise((sizes - different) / (sizes + different))


def sketches(digests: Column) -> Column:
    """The cells of a text's fingerprint, one sketch for each group of its digests."""
    return F.transform(dealt(digests, halvings(digests)), lambda group: sketch(group, WIDTH))


def likeness(left: Column, right: Column) -> Column:
    """Share of common paragraphs, from 0 to 1, told from ``sketches`` alone; null if they can't tell."""

    def in_groups(groups: Column, n: Column) -> Column:
        """Neighbouring groups put together until ``n`` are left."""

        def joined(i: Column, each: Column) -> Column:
            return F.aggregate(F.slice(groups, i * each + 2, each - 1), F.get(groups, i * each), lambda a, b: combined(a, b, 1))

        return let((F.size(groups) / n).cast("int"), lambda each: F.transform(F.sequence(F.lit(0), n - 1), lambda i: joined(i, each)))

    def held(groups: Column) -> Column:
        return total(F.transform(groups, lambda cells: total(F.transform(F.slice(cells, 1, WIDTH), lambda c: c["n"]))))

    def compared(a: Column, b: Column) -> Column:
        n = F.least(F.size(a), F.size(b))
        return share(held(a) + held(b), total(F.zip_with(in_groups(a, n), in_groups(b, n), lambda x, y: peeled(x, y, WIDTH))))

    return let(F.struct(left.alias("left"), right.alias("right")), lambda pair: compared(pair["left"], pair["right"]))


def likeness_of_sets(left: Column, right: Column) -> Column:
    """The same from all digests of both texts, through larger and larger sketches.

    The last resort, when even the largest sketches of a group hide some, is to compare the group.
    """

    def different(a: Column, b: Column) -> Column:
        larger = [peeled(sketch(a, width), sketch(b, width), width) for width in LARGER]
        return F.coalesce(*larger, F.size(F.array_except(a, b)) + F.size(F.array_except(b, a)))

    times = F.greatest(halvings(left), halvings(right))
    return share(F.size(left) + F.size(right), total(F.zip_with(dealt(left, times), dealt(right, times), different)))


def written(text: Column, groups: Column) -> Column:
    """A fingerprint as text: the whole text's digest, then the cells of each group in hexadecimal."""
    cells = F.transform(
        groups,
        lambda g: F.array_join(F.transform(g, lambda c: F.when(c["n"] == 0, "").otherwise(F.concat_ws(".", c["n"], F.hex(c["x"])))), ","),
    )
    return F.concat_ws(":", F.hex(F.xxhash64(text)), F.array_join(cells, "/"))


def parsed(fingerprint: Column) -> Column:
    """The ``sketches`` in a written fingerprint."""

    def cell(text: Column) -> Column:
        n, x = F.substring_index(text, ".", 1).cast("int"), F.conv(F.substring_index(text, ".", -1), 16, -10).cast("long")
        return F.struct(F.when(text == "", 0).otherwise(n).alias("n"), F.when(text == "", F.lit(0)).otherwise(x).alias("x"))

    groups = F.split(F.substring_index(fingerprint, ":", -1), "/")
    return F.transform(groups, lambda g: F.transform(F.split(g, ","), cell))


def following(ids: DataFrame) -> DataFrame:
    """``doc_id`` and ``next_id``, the next smaller one; the smallest is followed by the largest.

    Ids are dealt to ranges. Each range finds its own successors, and only the largest id of
    each is needed to link the ranges.
    """
    ranged = save(ids.select("doc_id").distinct().repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()), "ids")
    tops = ranged.groupBy("part").agg(F.max("doc_id").alias("top"))
    whole = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    linked = tops.select("part", F.coalesce(F.lag("top").over(Window.orderBy("part")), F.last("top").over(whole)).alias("link"))
    own = F.lag("doc_id").over(Window.partitionBy("part").orderBy("doc_id"))
    return ranged.withColumn("own", own).join(linked, "part").select("doc_id", F.coalesce("own", "link").alias("next_id"))


def compared(docs: DataFrame) -> DataFrame:
    """Each text's fingerprint beside those of an edited version and of the next document.

    The edited version has its last third replaced by the beginning of the next document.
    """
    texts = (
        docs.where("doc_id IS NOT NULL")
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.min(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("text"))
    )
    sizes = docs.select("doc_id", F.char_length("text").alias("n"))
    order = save(following(docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"))), "order")
    longest = sizes.groupBy("doc_id").agg(F.coalesce(F.max("n"), F.lit(0)).alias("n"))
    heads = (
        texts.join(order.join(longest, "doc_id").select(F.col("doc_id").alias("of"), F.col("next_id").alias("doc_id"), "n"), "doc_id")
        .select("of", F.expr("left(text, CAST(n DIV 3 AS INT))").alias("head"), paragraphs(F.col("text")).alias("next_digests"))
    )
    return (
        texts.withColumn("n_chars", F.char_length("text").cast("long"))
        .join(heads, F.col("doc_id") == F.col("of"))
        .withColumn("cut", (F.col("n_chars") - F.expr("n_chars DIV 3")).cast("int"))
        .withColumn("edited", F.expr("concat(left(text, cut), left(head, CAST(n_chars DIV 3 AS INT)))"))
        .select("doc_id", "n_chars", "text", "edited", paragraphs(F.col("text")).alias("own"), paragraphs(F.col("edited")).alias("new"), "next_digests")
        .select("*", *[sketches(F.col(digests)).alias(f"{digests}_cells") for digests in ("own", "new", "next_digests")])
        .select(
            "doc_id",
            "n_chars",
            F.sha2("edited", 256).alias("edited_sha256"),
            written(F.col("text"), F.col("own_cells")).alias("fingerprint"),
            written(F.col("edited"), F.col("new_cells")).alias("edited_fingerprint"),
            *[
                F.coalesce(likeness(F.col("own_cells"), F.col(f"{other}_cells")), likeness_of_sets(F.col("own"), F.col(other))).alias(name)
                for name, other in (("near_edited", "new"), ("near_next", "next_digests"))
            ],
        )
    )


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of all documents and how alike they are to an edit and to their neighbour."""
    return compared(read(spark, base, "documents"))
