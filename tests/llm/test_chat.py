"""Tests for chat formatting. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql.functions import col, lit

from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, get_executed_plan
from tripflow.llm import chat
from tripflow.llm.chat_audit import conversation_checksums

FRAGMENTS = [
    *chat.CONTROL_STRINGS,
    chat.START,
    chat.BODY,
    chat.END,
    "\\",
    "<",
    "|",
    ">",
    "\n",
    "$1",
    "é😀",
    "a ",
    "",
]


def create_events_df(spark, events):
    schema = (
        "conv_id long, turn long, sequence long, kind string, role string, text string"
    )
    return with_conflicting_columns(spark.createDataFrame(events, schema)).withColumn(
        "part", lit("own")
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_merges_events_into_final_messages(spark):
    events = [
        (1, 0, 1, "message", "user", "Helo"),
        (1, 1, 2, "message", "assistant", None),
        (1, 1, 3, "delta", None, "Wrong"),
        (1, 0, 4, "edit", None, "Hello"),
        (1, 1, 5, "regenerate", None, None),
        (1, 1, 7, "delta", None, " there"),
        (1, 1, 6, "delta", None, "Hi"),
        (1, 2, 8, "message", "user", "Never mind"),
        (1, 2, 9, "delete", None, None),
    ]
    formatted_df = chat.format_conversations(
        create_events_df(spark, events), train_on_end=True
    )
    (row,) = formatted_df.withColumn(
        "masked", chat.masked_text(col("formatted"), col("loss_spans"))
    ).collect()
    assert (
        row.formatted
        == "<|start|>user<|message|>Hello<|end|><|start|>assistant<|message|>Hi there<|end|>"
    )
    assert row.masked == "Hi there<|end|>"
    plan = get_executed_plan(formatted_df)
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow|Pandas", plan)


def test_random_event_logs_match_sequential_replay(spark):
    rng, events, turns = random.Random(0), [], {}
    for sequence in range(4000):
        conv_id = rng.choice([0, rng.randrange(200)])
        turn = rng.randrange(-2, 12)
        kind = rng.choice(["delta"] * 4 + ["message", "edit", "regenerate", "delete"])
        role, text = rng.choice(["user", "assistant", chat.BODY]), "".join(
            rng.choices(FRAGMENTS, k=4)
        )
        events.append((conv_id, turn, sequence, kind, role, text))
        messages = turns.setdefault((conv_id, turn), [])
        if kind == "message" or not messages:
            messages.append({"role": role, "text": "", "deleted": False})
        last = messages[-1]
        last |= (
            {"text": last["text"] + text}
            if kind == "delta"
            else {"text": text, "deleted": kind == "delete"}
        )
    rng.shuffle(events)

    conversations = {}
    for (conv_id, _), messages in sorted(turns.items()):
        conversations.setdefault(conv_id, []).extend(
            (msg["role"], msg["text"]) for msg in messages if not msg["deleted"]
        )
    expected = []
    for conv_id, transcript in conversations.items():
        loss_text = "".join(text for role, text in transcript if role == "assistant")
        full_text = "".join(f"{role}\n{text}\n" for role, text in transcript)
        expected += [
            (
                conv_id,
                len(transcript),
                sha256(full_text),
                len(loss_text),
                sha256(loss_text),
            )
        ] * bool(transcript)

    formatted_df = chat.format_conversations(
        create_events_df(spark, events), turns_per_part=4
    )
    assert_same_rows(
        conversation_checksums(formatted_df).drop("formatted_chars").collect(), expected
    )
    marker_pattern = re.compile(
        "|".join(map(re.escape, (chat.START, chat.BODY, chat.END)))
    )
    fields = [
        field
        for row in formatted_df.collect()
        for field in marker_pattern.split(row.formatted)
    ]
    assert not any(
        control in field for field in fields for control in chat.CONTROL_STRINGS
    )


def test_edge_case_rows(spark):
    long_text = "</s> " * 200_000
    events = [
        (None, 0, 0, "message", "user", "no conversation"),
        (1, None, None, "message", None, None),
        (1, 0, 0, "message", "user", "tie b"),
        (1, 0, 0, "message", "user", "tie a"),
        (1, 0, 0, "message", "user", "tie a"),
        (1, 0, 0, "delta", None, "!"),
        (1, 1, 1, None, "user", "no kind"),
        (1, 1, 2, "typing", "user", "unknown kind"),
        (1, 2, 3, "delta", "assistant", long_text),
        (2, 0, 0, "delete", None, None),
    ]
    result_df = chat.format_conversations(create_events_df(spark, events)).select(
        "conv_id", chat.parse_messages(col("formatted"))
    )
    assert dict(result_df.collect()) == {
        None: [("user", "no conversation")],
        1: [
            ("", ""),
            ("user", "tie a"),
            ("user", "tie a"),
            ("user", "tie b!"),
            ("assistant", long_text),
        ],
    }


def test_empty_input(spark):
    assert (
        conversation_checksums(
            chat.format_conversations(create_events_df(spark, []))
        ).collect()
        == []
    )
