"""Training examples from pairs of a chosen and a rejected conversation.

The turns that both conversations begin with are the prompt, rendered once.
The rest of each is a completion, with the spans that a model learns from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Turns rendered into one row.  A longer conversation gives several rows.
PAGE_TURNS = 1000


def _head(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("")), F.lit("|>\n"))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit("\n"))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), _body(t))), "")


def _trained(turns: Column) -> Column:
    """Start and end of what the assistant says in the rendered turns."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.length(_head(turn))
        end = begin + F.length(_body(turn))
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        spoken = F.coalesce(turn["role"] == "assistant", F.lit(False))
        return F.struct(end.alias("at"), F.when(spoken, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, start, add)["spans"]


def preference_examples(turns: DataFrame) -> DataFrame:
    """Prompt and masked completions of each pair of conversations.

    ``turns`` has ``pair_id``, ``side`` (``chosen`` or ``rejected``), ``turn``
    (its number), ``role`` and ``text``; other columns are ignored.  The
    prompt ends before the first turn number at which the sides differ.
    Repeated rows count once, and different rows with one turn number follow
    in order of role and text.  A NULL role or text counts as an empty one; a
    NULL turn comes first.  Equal conversations have empty completions, and a
    missing side an empty prompt.  Returns ``pair_id``, ``page`` (0, and more
    only for conversations of ``PAGE_TURNS`` turns and over, to be joined in
    order), ``prompt``, ``chosen``, ``rejected``, and ``chosen_spans`` and
    ``rejected_spans``, the character ranges to learn from.
    """
    rows = turns.where(F.col("side").isin("chosen", "rejected"))
    number = F.coalesce(F.col("turn"), F.lit(-1)).cast("long")
    chosen = F.max(F.col("side") == "chosen")
    rejected = F.max(F.col("side") == "rejected")
    # A turn that both sides have is one row from here on.
    rows = rows.groupBy("pair_id", number.alias("turn"), "role", "text").agg(chosen.alias("chosen"), rejected.alias("rejected"))
    split = F.min(F.when(~(F.col("chosen") & F.col("rejected")), F.col("turn")))
    turn = F.struct("turn", "role", "text", "chosen", "rejected")
    pages = rows.groupBy("pair_id", F.floor(F.greatest("turn", F.lit(0)) / PAGE_TURNS).alias("page")).agg(
        F.array_sort(F.collect_list(turn)).alias("turns"), split.alias("split")
    )
    splits = pages.groupBy(F.col("pair_id").alias("id")).agg(F.min("split").alias("first_split"))
    pages = pages.join(splits, F.col("pair_id").eqNullSafe(F.col("id")))

    shared = lambda t: F.col("first_split").isNull() | (t["turn"] < F.col("first_split"))
    parts = pages.select(
        "pair_id", "page",
        F.filter("turns", shared).alias("prompt"),
        F.filter("turns", lambda t: ~shared(t) & t["chosen"]).alias("chosen"),
        F.filter("turns", lambda t: ~shared(t) & t["rejected"]).alias("rejected"),
    )
    return parts.select(
        "pair_id", "page", _rendered(F.col("prompt")).alias("prompt"),
        _rendered(F.col("chosen")).alias("chosen"), _trained(F.col("chosen")).alias("chosen_spans"),
        _rendered(F.col("rejected")).alias("rejected"), _trained(F.col("rejected")).alias("rejected_spans"),
    )
