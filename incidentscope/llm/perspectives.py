"""Chat training text from every participant's point of view.

A dialogue between several speakers holds a training example for each of them. For each
participant the whole dialogue is rendered with that speaker as the assistant and all others
as named users, and only the participant's own words are marked as targets of the loss.

The result has one row for each turn and perspective. A dialogue is therefore never gathered
into one row, and one that holds a large share of all turns costs no task more than its part.
:func:`join_segments` puts together the dialogues that fit into a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYSTEM = "system"
UNKNOWN = "unknown"
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _plain(text: Column) -> Column:
    """Text in which the markers of turns cannot occur."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """Render each dialogue (``conv_id``, ``turn``, ``role``, ``text``) once for every participant.

    Participants are the distinct roles of a dialogue except ``system``; a null role is the
    participant ``unknown``. Returns ``conv_id``, ``perspective``, ``turn``, ``speaker``,
    ``segment`` (the rendered turn) and ``mask_start`` and ``mask_end``, the characters of the
    segment that the perspective's speaker produced, closing marker included; both are 0 in
    turns of others. Segments in the order of ``turn``, ``speaker`` and ``segment`` make up the
    dialogue. System turns keep their role and are never a target. A null text is an empty
    turn, repeated turns stay repeated, a dialogue of system turns alone has no perspective,
    and turns without a ``conv_id`` belong to no dialogue. Other columns are left out.
    """
    said = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.coalesce("role", F.lit(UNKNOWN)).alias("speaker"), _plain(F.col("text")).alias("text")
    )
    participants = said.where(F.col("speaker") != SYSTEM).select("conv_id", F.col("speaker").alias("perspective")).distinct()
    own = F.col("speaker") == F.col("perspective")
    head = (
        F.when(F.col("speaker") == SYSTEM, F.lit(f"{OPEN}system\n"))
        .when(own, F.lit(f"{OPEN}assistant\n"))
        .otherwise(F.concat(F.lit(f"{OPEN}user name="), _plain(F.col("speaker")), F.lit("\n")))
    )
    start = F.when(own, F.length("head")).otherwise(0)
    return (
        said.join(participants, "conv_id")
        .withColumn("head", head)
        .select(
            "conv_id",
            "perspective",
            "turn",
            "speaker",
            F.concat("head", "text", F.lit(f"{CLOSE}\n")).alias("segment"),
            start.alias("mask_start"),
            F.when(own, F.length("head") + F.length("text") + len(CLOSE)).otherwise(0).alias("mask_end"),
        )
    )


def join_segments(segments: DataFrame) -> DataFrame:
    """One row for each dialogue and perspective: ``text`` and ``masks``, its target spans in characters.

    Only for dialogues whose text fits into a row.
    """
    part = F.struct("turn", "speaker", "segment", "mask_start", "mask_end")
    gathered = segments.groupBy("conv_id", "perspective").agg(F.array_sort(F.collect_list(part)).alias("parts"))
    begun = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("masks"))

    def add(state: Column, x: Column) -> Column:
        span = F.struct((state.at + x.mask_start).alias("start"), (state.at + x.mask_end).alias("end"))
        masks = F.when(x.mask_end > 0, F.concat(state.masks, F.array(span))).otherwise(state.masks)
        return F.struct((state.at + F.length(x.segment)).alias("at"), masks.alias("masks"))

    return gathered.select(
        "conv_id",
        "perspective",
        F.array_join(F.transform("parts", lambda x: x.segment), "").alias("text"),
        F.aggregate("parts", begun, add, lambda s: s.masks).alias("masks"),
    )
