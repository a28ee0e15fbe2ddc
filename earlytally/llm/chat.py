"""Format conversations for training, escaping any content that could be mistaken for a template marker.

Every rendered turn is validated by a round-trip parse. On a mismatch, it is rendered again at the next escape level,
so ordinary text is never altered. Only built-in Spark functions are used.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earlytally.llm.expressions import let, prefix_scan
from earlytally.operators.joins import join_null_safe
from earlytally.operators.ranking import number_rows
from earlytally.workspace import materialize_as_table

# Escaping replaces a marker's first character with a numeric character reference, so "&#" itself may need escaping.
_ESCAPE_OPENER = "&#"
_AS_WRITTEN, _MARKERS_ESCAPED, _ALL_ESCAPED = range(3)
_MAX_TURN = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Chat template with the grammar `(start role "\\n" text end "\\n")*`. Defaults to the ChatML markers."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of `(role, text)` turns. Markers are recognized at any position."""

        def parse_turn(body: Column) -> Column:
            role = F.substring_index(body, "\n", 1)
            text = F.substr(body, F.length(role) + 2)
            return F.struct(
                self.unescape(role, "\n").alias("role"),
                self.unescape(text).alias("text"),
            )

        segments = F.filter(
            F.split(formatted, re.escape(self.start)), lambda _, i: i > 0
        )
        return F.transform(
            segments,
            lambda segment: let(F.substring_index(segment, self.end, 1), parse_turn),
        )

    def render(self, role: Column, text: Column) -> Column:
        """Render one turn at the lowest escape level that round-trips the role and text exactly."""
        expected = F.array(F.struct(role.alias("role"), text.alias("text")))

        def try_render(level: int) -> Column:
            header = F.concat(
                F.lit(self.start), self._escape(role, level, "\n"), F.lit("\n")
            )
            rendered = F.concat(
                header, self._escape(text, level), F.lit(f"{self.end}\n")
            )
            return let(
                rendered, lambda turn: F.when(self.parse(turn) == expected, turn)
            )

        error = F.raise_error(
            f"No escaping makes a turn parse back under the markers {self.start} and {self.end}."
        )
        return F.coalesce(
            *map(try_render, (_AS_WRITTEN, _MARKERS_ESCAPED, _ALL_ESCAPED)), error
        )

    def unescape(self, content: Column, *extra_markers: str) -> Column:
        """Restore the original text from escaped content, such as the text in a loss span."""
        reserved = (self.start, self.end, *extra_markers, _ESCAPE_OPENER)
        return reduce(
            lambda text, token: F.replace(
                text, F.lit(_escape_marker(token)), F.lit(token)
            ),
            reserved,
            content,
        )

    def _escape(self, content: Column, level: int, *extra_markers: str) -> Column:
        markers = (self.start, self.end, *extra_markers)
        reserved = {
            _AS_WRITTEN: (),
            _MARKERS_ESCAPED: markers,
            _ALL_ESCAPED: (_ESCAPE_OPENER, *markers),
        }[level]
        return reduce(
            lambda text, token: F.replace(
                text, F.lit(token), F.lit(_escape_marker(token))
            ),
            reserved,
            content,
        )


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), turns_per_part: int = 256
) -> DataFrame:
    """Format `(conv_id, turn, role, text)` rows as `(conv_id, part, n_turns, formatted, loss_spans)`.

    A conversation is its parts' `formatted` texts concatenated in order. Parts are capped at `turns_per_part` turns, so
    most conversations fit in one and long ones are never collected into one row. `loss_spans` holds the `start` and
    `end` code point offsets of each trained-role text. The job fails if any part does not round-trip.

    A null role or text is treated as empty. Turns are ordered by `turn` (nulls last), then by role and text. Duplicate
    rows are kept as separate turns. Rows with a null `conv_id` form one conversation. Other columns are ignored.
    """
    turns = turns.select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_TURN)).alias("turn"),
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    parts = (
        _assign_parts(turns, turns_per_part)
        .groupBy("conv_id", "part")
        .agg(sorted_turns.alias("source"))
    )
    parts = parts.withColumn(
        "rendered",
        F.transform("source", lambda turn: template.render(turn.role, turn.text)),
    )
    parts = parts.withColumn("formatted", F.array_join("rendered", ""))

    def get_text_span(turn: Column, end: Column) -> Column:
        header_len = F.locate("\n", turn, len(template.start) + 1)
        return F.struct(
            (end - F.length(turn) + header_len).alias("start"),
            (end - len(template.end) - 1).alias("end"),
        )

    spans = F.zip_with(
        "rendered",
        prefix_scan(F.transform("rendered", lambda turn: F.length(turn))),
        get_text_span,
    )
    round_trips = template.parse(F.col("formatted")) == F.transform(
        "source", lambda turn: turn.dropFields("turn")
    )
    validated = F.when(round_trips, F.col("formatted")).otherwise(
        F.raise_error("A conversation does not parse back.")
    )
    return parts.select(
        "conv_id",
        "part",
        F.size("source").alias("n_turns"),
        validated.alias("formatted"),
        F.filter(
            spans, lambda _, i: F.get("source", i).role == template.trained_role
        ).alias("loss_spans"),
    )


def summarize_formatted_chats(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return counts and hashes of the parsed turns and loss-span text for each conversation from `format_chats`.

    SHA-256 digests are not mergeable, so this report, unlike `format_chats`, concatenates each conversation's parts.
    """
    turns = template.parse(F.col("formatted"))
    turn_texts = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    loss_texts = F.transform(
        "loss_spans",
        lambda span: template.unescape(
            F.substr("formatted", span.start + 1, span.end - span.start)
        ),
    )
    parsed = F.struct(
        "part",
        F.array_join(turn_texts, "").alias("turns"),
        F.array_join(loss_texts, "").alias("loss"),
    )
    conversations = (
        parts.withColumn("turns", turns)
        .groupBy("conv_id")
        .agg(
            F.sum(F.size("turns")).alias("n_turns"),
            F.sum(F.length("formatted")).alias("formatted_chars"),
            F.sort_array(F.collect_list(parsed)).alias("found"),
        )
    )
    full_loss_text = F.array_join("found.loss", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("found.turns", ""), 256).alias("turns_sha256"),
        F.length(full_loss_text).cast("long").alias("loss_chars"),
        F.sha2(full_loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _escape_marker(marker: str) -> str:
    return f"{_ESCAPE_OPENER}{ord(marker[0])};{marker[1:]}"


def _assign_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign `part` by turn number, or by row number in conversations where duplicate turn numbers overflow a part."""
    by_turn = turns.withColumn("part", F.expr(f"turn div {turns_per_part}"))
    oversized_parts = (
        by_turn.groupBy("conv_id", "part")
        .count()
        .filter(F.col("count") > turns_per_part)
    )
    skewed_ids = materialize_as_table(oversized_parts.select("conv_id").distinct())
    if skewed_ids.isEmpty():
        return by_turn

    # The partition id is only a tiebreaker to split long runs of identical rows, whose order does not matter.
    skewed = join_null_safe(turns, skewed_ids, ["conv_id"], "left_semi").withColumn(
        "origin", F.spark_partition_id()
    )
    numbered = number_rows(
        materialize_as_table(skewed), ["conv_id"], ["turn", "role", "text", "origin"]
    )
    by_position = numbered.select(
        *turns.columns, F.expr(f"(position - 1) div {turns_per_part} AS part")
    )
    return join_null_safe(by_turn, skewed_ids, ["conv_id"], "left_anti").unionByName(
        by_position
    )
