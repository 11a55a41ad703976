"""Preference pairs as one prompt and two completions with loss masks.

The chosen and the rejected conversation of a pair share their first turns. The longest common run
of whole turns is rendered once, as the prompt; what follows is rendered for each side. Only what
the assistant says in a completion, up to and with the end mark, counts towards the loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"
BEGIN, END = "<|im_start|>", "<|im_end|>"


def _turns(column: str) -> Column:
    """The turns with null roles and texts as empty ones."""
    empty = F.lit("")
    return F.transform(F.coalesce(F.col(column), F.array().cast("array<struct<role:string,text:string>>")),
                       lambda t: F.struct(F.coalesce(t["role"], empty).alias("role"), F.coalesce(t["text"], empty).alias("text")))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit(BEGIN), t["role"], F.lit("\n"), t["text"], F.lit(END + "\n"))), "")


def _loss_spans(turns: Column) -> Column:
    """For each assistant turn, where its text begins in the rendered turns and its length with the
    end mark, in characters."""
    head, tail = len(BEGIN) + 1, len(END)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(state: Column, t: Column) -> Column:
        size = F.char_length(t["text"]) + tail
        begin = state["at"] + head + F.char_length(t["role"])
        span = F.array(F.struct(begin.alias("start"), size.alias("length")))
        return F.struct((begin + size + 1).alias("at"), F.when(t["role"] == ASSISTANT, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, start, add, lambda state: state["spans"])


def format_preferences(pairs: DataFrame, chosen_col: str = "chosen", rejected_col: str = "rejected") -> DataFrame:
    """`pairs` with its two conversations (arrays of role and text, in order) replaced by prompt,
    n_prompt_turns, chosen, rejected, and chosen_loss and rejected_loss: arrays of (start, length)
    in characters of the completion.

    Null conversations are empty, as are null roles and texts. Equal conversations are all prompt
    and leave both completions empty; without a common turn the prompt is empty. Repeated rows stay.
    Columns of `pairs` with these names are replaced.
    """
    made = ("prompt", "n_prompt_turns", "chosen", "rejected", "chosen_loss", "rejected_loss")
    keep = [c for c in pairs.columns if c not in (chosen_col, rejected_col, *made)]
    a, b, n = F.col("__a"), F.col("__b"), F.col("n_prompt_turns")
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    after = F.lit(1) + n
    rest_a, rest_b = (F.slice(x, after, F.greatest(F.size(x) - n, F.lit(0))) for x in (a, b))
    return (
        pairs.select(*keep, _turns(chosen_col).alias("__a"), _turns(rejected_col).alias("__b"))
        .withColumn("n_prompt_turns", F.coalesce(F.nullif(F.array_position(same, False), F.lit(0)) - 1, F.size(a)).cast("int"))
        .select(*keep, _render(F.slice(a, F.lit(1), n)).alias("prompt"), "n_prompt_turns",
                _render(rest_a).alias("chosen"), _render(rest_b).alias("rejected"),
                _loss_spans(rest_a).alias("chosen_loss"), _loss_spans(rest_b).alias("rejected_loss"))
    )
