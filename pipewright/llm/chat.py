"""Chat formatting: conversations to training text with a loss flag for each segment.

A template lists the roles, which role may follow which, and whose text is
learned. A finite-state machine walks each conversation's roles by it. The
output is a list of segments, marks and texts, so the loss mask needs no search.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Every mark starts with ``<|``. In a text, a backslash is put between the two characters, and taken out again.
START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"
_TO_ESCAPE, _ESCAPED = r"<(\\*)\|", r"<\\(\\*)\|"


@dataclass(frozen=True)
class Template:
    """``follows`` gives the roles allowed after each state; the first state is ``""``."""

    follows: Mapping[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    ends: tuple[str, ...] = ("assistant",)
    learned: tuple[str, ...] = ("assistant",)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _TO_ESCAPE, r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "<$1|")


def _is_valid(turns: Column, template: Template) -> Column:
    """Run the state machine over the roles; a step that isn't allowed leads to the state null, which has no way out."""
    follows = F.create_map(*(x for state, roles in template.follows.items() for x in (
        F.lit(state), F.array(*(F.lit(r) for r in roles)))))
    last = F.aggregate(turns, F.lit(""), lambda state, turn: F.when(
        F.array_contains(F.try_element_at(follows, state), turn["role"]), turn["role"]))
    return F.coalesce(last.isin(*template.ends), F.lit(False))


def format_conversations(conversations: DataFrame, template: Template | None = None) -> DataFrame:
    """One row for each ``conv_id``: its ``segments`` (array of ``text`` and ``loss``) and whether its roles are ``valid``.

    Turns are ordered by ``turn``, nulls first, ties by role and text; repeated
    rows are repeated turns. A null role or text counts as empty. Conversations
    with a turn out of order are formatted as well and marked as not valid. A
    conversation is one training example and has to fit into one row. Other
    columns are ignored.
    """
    template = template or Template()
    row = F.struct(F.col("turn"), F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                   F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    turns = conversations.select("conv_id", row.alias("row")).groupBy("conv_id").agg(F.array_sort(F.collect_list("row")).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit(START), escape(t["role"]), F.lit(TEXT)), F.lit(False)),
        segment(escape(t["text"]), t["role"].isin(*template.learned)),
        segment(F.lit(END), F.lit(False)))))
    return turns.select("conv_id", segments.alias("segments"), _is_valid(F.col("turns"), template).alias("valid"))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of ``role`` and ``text``."""
    parts = F.filter(F.split(formatted, r"<\|end\|>", -1), lambda p: p != "")

    def turn(part: Column) -> Column:
        sides = F.split(F.substring(part, len(START) + 1, 2**31 - 1), r"<\|text\|>", 2)
        return F.struct(unescape(sides[0]).alias("role"), unescape(sides[1]).alias("text"))

    return F.transform(parts, turn)


def conversation_digests(conversations: DataFrame, template: Template | None = None) -> DataFrame:
    """Format all conversations and describe each by what its formatted text reads back as.

    ``turns_sha256`` hashes role, line feed, text, line feed of every turn;
    ``loss_chars`` and ``loss_sha256`` are of the text under the loss mask.
    """
    done = format_conversations(conversations, template).select(
        "conv_id", "valid", formatted_text(F.col("segments")).alias("formatted"), learned_text(F.col("segments")).alias("learned"))
    turns = done.withColumn("turns", read_turns(F.col("formatted")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid")
