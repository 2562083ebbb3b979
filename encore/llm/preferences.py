"""Format pairs of a chosen and a rejected conversation for preference training.

The turns that both conversations begin with are rendered once, as the prompt. What follows
is rendered for each of them as a completion, and only the assistant's turns there are marked
for training. The result has a row per rendered turn rather than one text per conversation,
so a conversation of any length is formatted by many tasks.

Nulls and odd rows: a null text renders as an empty one, a null role as ``user``, and turns
without a number come last. Conversations whose turns have the same number, role and text are
the same, whatever order the rows have; repeated rows of a turn come back as often as they
occur, in the prompt as often as in the chosen one. If one conversation begins with all of the
other, the shorter has no completion. Columns other than those named are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LAST = (1 << 63) - 1
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def formatted(turns: DataFrame) -> DataFrame:
    """``pair_id``, ``part``, ``turn``, ``rendered`` and ``trained`` for each turn.

    ``turns`` has ``pair_id``, ``side`` (``chosen`` or ``rejected``), ``turn``, ``role`` and
    ``text``. ``part`` is ``prompt`` or the side.
    """
    turns = turns.select(
        "pair_id",
        "side",
        F.coalesce(F.col("turn").cast("long"), F.lit(LAST)).alias("turn"),
        F.coalesce("role", F.lit("user")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    chosen = F.col("side") == "chosen"
    parting = (
        turns.groupBy("pair_id", "turn", F.xxhash64("role", "text").alias("digest"))
        .agg(F.count_if(chosen).alias("chosen"), F.count_if(~chosen).alias("rejected"))
        .where("chosen != rejected")
        .groupBy(F.col("pair_id").alias("parted"))
        .agg(F.min("turn").alias("first_own"))
    )
    shared = F.coalesce(F.col("turn") < F.col("first_own"), F.lit(True))
    return (
        turns.join(parting, F.expr("pair_id <=> parted"), "left")
        .where(~shared | (F.col("side") == "chosen"))
        .select(
            "pair_id",
            F.when(shared, "prompt").otherwise(F.col("side")).alias("part"),
            "turn",
            F.concat(F.lit(OPEN), "role", F.lit("\n"), "text", F.lit(CLOSE)).alias("rendered"),
            (~shared & (F.col("role") == "assistant")).alias("trained"),
        )
    )
