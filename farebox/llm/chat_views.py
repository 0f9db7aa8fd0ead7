"""Chat formatting: every dialogue rendered once from each participant's point of view.

In a participant's view their own turns are the assistant's and are trained on; everyone else
is a named user.  System turns stay system turns and belong to nobody.  A view is cut into parts of
``PART_TURNS`` turns, so a conversation of any length is rendered by many tasks; parts in order
make up the whole dialogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_TURNS = 64
TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"


def unmarked(text: F.Column) -> F.Column:
    """The text with a backslash in each mark it holds, so that no speaker can begin another's turn."""
    return F.regexp_replace(text, r"<\|(?=im_(?:start|end)\|>)", r"<\\|")


def rendered_views(turns: DataFrame) -> DataFrame:
    """One row per conversation, participant and part, from ``conv_id``, ``turn``, ``role`` and ``text``.

    ``text`` is the rendered dialogue.  ``trained`` lists the spans of it to train on, from 0
    and end exclusive, each holding one own turn with its end mark.  ``part`` counts from 0.

    A turn that is repeated as a whole is rendered once.  Turns with an equal number are ordered by
    role and text, turns without a number come first.  A null text is empty.  A turn without
    a role is shown as the user ``unknown``, who has no view; a conversation without any
    participant has none either.  Turn marks within a text or role are written with a backslash.  Null conversation ids make up one conversation.
    """
    said = turns.select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    numbered = said.withColumn("block", F.floor(F.col("turn") / PART_TURNS)).withColumn(
        "piece", F.expr(f"floor((row_number() OVER (PARTITION BY conv_id, block ORDER BY turn, role, text) - 1) / {PART_TURNS})"))
    pieces_of = numbered.groupBy("conv_id", "block", "piece").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    # Parts are numbered without their texts, so that one task never holds a whole conversation.
    blocks = said.groupBy("conv_id", F.floor(F.col("turn") / PART_TURNS).alias("block")).agg(
        F.ceil(F.count(F.lit(1)) / PART_TURNS).alias("pieces")).selectExpr(
        "conv_id AS c", "block AS b", "sum(pieces) OVER (PARTITION BY conv_id ORDER BY block) - pieces AS earlier")
    parts = pieces_of.join(blocks, F.col("conv_id").eqNullSafe(F.col("c")) & F.col("block").eqNullSafe(F.col("b"))).select(
        "conv_id", (F.col("earlier") + F.col("piece")).cast("int").alias("part"), "turns")

    people = turns.where("role IS NOT NULL AND role <> 'system'").select(F.col("conv_id").alias("of"), F.col("role").alias("participant")).distinct()
    views = parts.join(people, F.col("conv_id").eqNullSafe(F.col("of")))

    def head(turn: F.Column) -> F.Column:
        speaker = (
            F.when(turn.role == F.col("participant"), "assistant")
            .when(turn.role == "system", "system")
            .otherwise(F.concat(F.lit("user name="), F.translate(unmarked(turn.role), "\r\n", "  ")))
        )
        return F.concat(F.lit(TURN_START), speaker, F.lit("\n"))

    pieces = F.transform("turns", lambda t: F.struct(
        head(t).alias("head"), F.concat(unmarked(t.text), F.lit(TURN_END)).alias("body"), (t.role == F.col("participant")).alias("own")))
    no_spans = F.array().cast("array<struct<start:int,end:int>>")

    def with_span(done: F.Column, piece: F.Column) -> F.Column:
        start = done.at + F.length(piece.head)
        end = start + F.length(piece.body)
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(piece.own, F.concat(done.spans, span)).otherwise(done.spans).alias("spans"))

    spans = F.aggregate("pieces", F.struct(F.lit(0).alias("at"), no_spans.alias("spans")), with_span, lambda done: done.spans)
    return views.withColumn("pieces", pieces).select(
        "conv_id", "participant", "part", F.size("turns").alias("n_turns"),
        F.array_join(F.transform("pieces", lambda p: F.concat(p.head, p.body)), "").alias("text"), spans.alias("trained"))
