"""Reconstruct conversations from event logs and render them for training, using only DataFrame operations.

A log has the columns ``conv_id``, ``turn``, ``sequence``, ``kind``, ``role`` and ``text``. Within a
turn, events are applied in order of ``sequence``, which may be of any sortable type:

- ``message`` starts a message with its role and initial text,
- ``delta`` appends streamed text to the most recent message,
- ``edit`` replaces its text, and ``regenerate`` restarts it,
- ``delete`` removes it unless it is later edited or regenerated.

Later turns are not affected; a client that drops them on an edit must log their deletion. Conversations
are split into parts of ``turns_per_part`` turns, each processed in one task. The job needs only one shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_position,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    length,
    lit,
    max_by,
    min_by,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from tripflow.llm.corpus import text_or_empty

# A message is rendered as START, its role, BODY, its text and END.
START = "<|start|>"
BODY = "<|message|>"
END = "<|end|>"

# Strings that must be escaped in message text before tokenization: the prefix of special tokens like
# the three above, and the special tokens of other common chat templates.
CONTROL_STRINGS = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

_RESET_EVENT_TYPES = ("message", "edit", "regenerate", "delete")
_PART_KEYS = ("conv_id", "part")


def escape(text: Column) -> Column:
    """Double every backslash, and insert one after the first character of every control string."""
    control_pattern = "|".join(
        f"{re.escape(control[0])}(?={re.escape(control[1:])})"
        for control in CONTROL_STRINGS
    )
    return regexp_replace(text, rf"\\|{control_pattern}", r"$0\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def replay_events(events: DataFrame, turns_per_part: int = 1024) -> DataFrame:
    """Replay the event log and return the final state of each message.

    The columns are ``conv_id``, ``part``, ``turn``, ``message`` (index within the turn), ``role`` and ``text``.

    Null texts and roles become empty strings. Null turns and sequences sort first, and rows with a
    null ``conv_id`` form one conversation. Ties on sequence are broken by kind (in the order listed
    above, with deltas last), then by role and text. Duplicate events are each applied. Events before
    a turn's first ``message`` form a separate message; events with a null or unknown kind are ignored.
    """
    kind_rank = array_position(lit([*_RESET_EVENT_TYPES, "delta"]), col("kind"))
    part = zeroifnull(expr(f"turn DIV {int(turns_per_part)}"))
    window = Window.partitionBy(*_PART_KEYS, "turn").orderBy(
        "sequence", kind_rank, "role", "text"
    )
    reset_step = when(col("kind").isin(*_RESET_EVENT_TYPES), col("step"))
    steps_since_reset = F.filter(
        "steps", lambda event: event.step >= zeroifnull("last_restart")
    )
    return (
        events.filter(kind_rank > 0)
        .select(
            "conv_id",
            part.alias("part"),
            "turn",
            "sequence",
            "kind",
            "role",
            text_or_empty().alias("text"),
        )
        .repartition(*_PART_KEYS)
        .withColumns(
            {
                "step": row_number().over(window),
                "message": count_if(kind_rank == 1).over(
                    window.rowsBetween(Window.unboundedPreceding, 0)
                ),
            }
        )
        .groupBy(*_PART_KEYS, "turn", "message")
        .agg(
            sort_array(collect_list(struct("step", "text"))).alias("steps"),
            min_by("role", when(col("role").isNotNull(), col("step"))).alias("role"),
            F.max(reset_step).alias("last_restart"),
            max_by("kind", reset_step).alias("state"),
        )
        .filter(~col("state").eqNullSafe("delete"))
        .withColumns(
            {
                "role": text_or_empty("role"),
                "text": array_join(steps_since_reset["text"], ""),
            }
        )
        .select(*_PART_KEYS, "turn", "message", "role", "text")
    )


def render(
    messages: DataFrame, trained_role: str = "assistant", train_on_end: bool = False
) -> DataFrame:
    """Render one row per ``conv_id`` and ``part``, with its ``formatted`` text and loss mask, ``loss_spans``.

    Each span has a zero-based ``start`` and a ``length``, in code points. It covers the text of one
    ``trained_role`` message, plus the end token if ``train_on_end`` is set. Concatenating the parts
    in order gives the full conversation. Conversations without messages produce no rows.
    """
    message_length = length("head") + length("body") + len(END)
    window = (
        Window.partitionBy(*_PART_KEYS)
        .orderBy("turn", "message")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    span = struct(
        (col("ends") - length("body") - len(END)).cast("int").alias("start"),
        (length("body") + len(END) * train_on_end).alias("length"),
    )
    rendered = struct(
        "ends",
        concat("head", "body", lit(END)).alias("text"),
        when(col("role") == trained_role, span).alias("span"),
    )
    header = concat(lit(START), escape(col("role")), lit(BODY))
    return (
        messages.withColumns({"head": header, "body": escape(col("text"))})
        .withColumn("ends", F.sum(message_length).over(window))
        .groupBy(*_PART_KEYS)
        .agg(sort_array(collect_list(rendered)).alias("rendered"))
        .select(
            *_PART_KEYS,
            array_join("rendered.text", "").alias("formatted"),
            array_compact("rendered.span").alias("loss_spans"),
        )
    )


def format_conversations(
    events: DataFrame, turns_per_part: int = 1024, **options: object
) -> DataFrame:
    """Apply :func:`replay_events`, then :func:`render` with the given ``options``."""
    return render(replay_events(events, turns_per_part), **options)


def parse_messages(formatted: Column) -> Column:
    """Parse formatted text back into the original ``role`` and ``text`` of each message."""
    messages = F.filter(split(formatted, re.escape(START)), lambda _, index: index > 0)
    fields = transform(
        messages, lambda message: split(message, f"{re.escape(BODY)}|{re.escape(END)}")
    )
    return transform(
        fields,
        lambda x: struct(unescape(x[0]).alias("role"), unescape(x[1]).alias("text")),
    )


def masked_text(formatted: Column, spans: Column) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated without separators."""
    return array_join(
        transform(
            spans, lambda span: unescape(formatted.substr(span.start + 1, span.length))
        ),
        "",
    )
