"""Render canonical turns as training text with a loss mask, and parse it back, using DataFrame functions only.

A turn is ``<|im_start|>role\\ntext<|im_end|>\\n``. Inside roles and texts, ``<|`` is escaped, so no text can inject a
turn or any other control token; ``&`` is escaped too, which makes the escaping reversible.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_TEXT_ESCAPES = (("&", "&amp;"), ("<|", "&lt;|"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, ("\n", "&#10;"))


def format_chats(
    records: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    positions_per_part: int | None = None,
) -> DataFrame:
    """Render rows of ``conv_id``, ``position`` and ``turns`` as one training example per conversation.

    Returns ``conv_id``, ``part``, ``formatted`` and ``loss_spans``: the ``start`` and ``length``, in UTF-8 bytes, of
    each text from a trained role. Requires one shuffle. Each example is a single value, so it must fit in a task's
    memory; for unbounded conversations, ``positions_per_part`` splits them by position and distributes the parts.

    Records are ordered by ``position``, nulls last, with ties broken by content. Duplicate rows are all rendered,
    and rows with a null ``conv_id`` form one conversation. A record that matched no layout has null ``turns`` and is
    skipped; ``n_unrecognised`` counts these so that incomplete examples can be filtered out. An empty text has a
    zero-length span, other columns are ignored, and empty input returns no rows.
    """
    part = (
        F.floor(F.col("position") / positions_per_part)
        if positions_per_part
        else F.lit(0).cast("long")
    )
    projected = records.select("conv_id", part.alias("part"), "position", "turns")
    example_window = Window.partitionBy("conv_id", "part")
    position_window = example_window.orderBy(F.asc_nulls_last("position"), "turns")
    numbered = projected.withColumn("record", F.row_number().over(position_window))
    is_unrecognised = F.col("turns").isNull().alias("unrecognised")
    exploded_turns = F.posexplode_outer("turns")
    turns = numbered.select(
        "conv_id",
        "part",
        "record",
        is_unrecognised,
        exploded_turns.alias("place", "turn"),
    )

    header = F.concat(
        F.lit(TURN_START), _replace_all(F.col("turn.role"), _ROLE_ESCAPES), F.lit("\n")
    )
    escaped = turns.withColumns(
        {"opening": header, "body": _replace_all(F.col("turn.text"), _TEXT_ESCAPES)}
    )
    rendered = F.concat("opening", "body", F.lit(TURN_END))
    length = F.octet_length("body").cast("long")
    running_window = example_window.orderBy("record", "place").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    start = (
        F.sum(F.octet_length(rendered)).over(running_window) - len(TURN_END) - length
    )
    is_trained = F.col("turn.role").isin(*trained_roles)
    segment = F.struct(
        start.alias("start"),
        length.alias("length"),
        is_trained.alias("trained"),
        rendered.alias("text"),
    )

    sorted_segments = F.sort_array(F.collect_list("piece")).alias("pieces")
    grouped = escaped.withColumn(
        "piece", F.when(F.col("turn").isNotNull(), segment)
    ).groupBy("conv_id", "part")
    examples = grouped.agg(
        sorted_segments, F.count_if("unrecognised").alias("n_unrecognised")
    )
    spans = F.transform(
        F.filter("pieces", lambda seg: seg["trained"]),
        lambda seg: seg.dropFields("trained", "text"),
    )
    formatted = F.array_join("pieces.text", "")
    return examples.select(
        "conv_id",
        "part",
        formatted.alias("formatted"),
        spans.alias("loss_spans"),
        "n_unrecognised",
    )


def parse_formatted_chats(examples: DataFrame) -> DataFrame:
    """Add or replace the unescaped ``turns`` and ``loss_texts``, using only ``formatted`` and ``loss_spans``."""

    def parse_turn(segment: Column) -> Column:
        role = F.substring_index(segment, "\n", 1)
        text = F.substring(
            segment,
            F.length(role) + 2,
            F.length(segment) - F.length(role) - 1 - len(TURN_END),
        )
        return F.struct(
            _unescape(role, _ROLE_ESCAPES).alias("role"),
            _unescape(text, _TEXT_ESCAPES).alias("text"),
        )

    def extract_loss_texts(data: Column) -> Column:
        def extract_span(span: Column) -> Column:
            start = (span["start"] + 1).cast("int")
            length = span["length"].cast("int")
            return _unescape(
                F.substring(data, start, length).cast("string"), _TEXT_ESCAPES
            )

        return F.transform("loss_spans", extract_span)

    segments = F.filter(F.split("formatted", re.escape(TURN_START)), lambda _, i: i > 0)
    # Bind the bytes to a lambda variable so they are copied once per row; a column would be copied once per span.
    loss_texts = F.flatten(
        F.transform(F.array(F.col("formatted").cast("binary")), extract_loss_texts)
    )
    return examples.withColumns(
        {"turns": F.transform(segments, parse_turn), "loss_texts": loss_texts}
    )


def _replace_all(text: Column, replacements: Sequence[tuple[str, str]]) -> Column:
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _unescape(text: Column, escapes: Sequence[tuple[str, str]]) -> Column:
    return _replace_all(
        text, [(escaped, plain) for plain, escaped in reversed(escapes)]
    )
