"""Tests for conversation event resolution and rendering. All chat turns are synthetic."""

import hashlib
from random import Random

from isotherm.llm import chat
from isotherm.llm.queries import conversation_digests
from tests.llm.support import with_conflicting_columns

EVENTS_SCHEMA = (
    "conv_id long, seq long, message_id string, kind string, role string, text string"
)
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_resolves_deltas_edits_and_regenerations_into_final_messages(spark):
    large_seq = 10**9
    events = [
        (1, 1, "q", "message", "user", "Helo"),
        (1, 2, "a", "message", "assistant", None),
        (1, 3, "a", "delta", None, "First try"),
        (1, 4, "q", "edit", None, "Hello"),
        (1, 5, "near", "message", "user", "Discarded"),
        (1, large_seq, "far", "message", "user", "Discarded too"),
        (1, large_seq + 1, "a", "regenerate", None, None),
        (1, large_seq + 2, "a", "delta", None, "Hi"),
        (1, large_seq + 2, "a", "delta", None, "Hi"),
        (1, large_seq + 3, "a", "delta", None, " there"),
        (1, None, "a", "delta", None, "!"),
        (1, large_seq + 4, "t", "delta", None, "anks"),
        (1, large_seq + 4, "t", "message", "user", "Th"),
        (1, large_seq + 5, "t", "typing", None, "Skipped"),
        (1, large_seq + 6, "t", None, None, "Skipped"),
        (None, 6, None, "delta", None, "Orphan"),
    ]
    Random(0).shuffle(events)
    events_df = with_conflicting_columns(
        spark.createDataFrame(events, EVENTS_SCHEMA),
        "step",
        "stretch",
        "earlier",
        "part",
    )
    rows = {row.conv_id: row for row in chat.format_conversations(events_df).collect()}
    assert {conv_id: row.text for conv_id, row in rows.items()} == {
        1: "<|im_start|>user\nHello<|im_end|>\n<|im_start|>assistant\nHi there!<|im_end|>\n"
        "<|im_start|>user\nThanks<|im_end|>\n",
        None: "<|im_start|>\nOrphan<|im_end|>\n",
    }
    assert [rows[1].text[start:end] for start, end in rows[1].loss_spans] == [
        "Hi there!"
    ]


def test_adversarial_turns_round_trip_through_size_limited_parts(spark):
    rng = Random(0)
    fragments = [
        "<|im_start|>",
        "<|im_end|>\n",
        "<",
        "|",
        "\\",
        "n",
        "\n",
        "assistant",
        "😀",
        " ",
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    turns = [
        (
            rng.choice([0, rng.randrange(30)]),
            rng.choice([None, rng.randrange(4), rng.randrange(-(10**6), 10**6)]),
            rng.choice(
                ["user", "assistant", "assistant", None, make_adversarial_text()]
            ),
            rng.choice([None, make_adversarial_text(), make_adversarial_text()]),
        )
        for _ in range(300)
    ]
    turns += [*turns[:20], (99, 0, "assistant", "long <| " * 50_000)]
    messages = chat.resolve_final_messages(
        chat.turns_to_events(spark.createDataFrame(turns, TURNS_SCHEMA))
    )
    rendered = chat.render(messages, part_chars=500).cache()
    assert rendered.filter("conv_id = 0 AND length(text) < 800").count() > 10
    digests = sorted(row[:5] for row in conversation_digests(rendered).collect())
    rendered.unpersist()

    expected = []
    for conv_id in sorted({turn[0] for turn in turns}):
        conv_turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for turn_conv_id, turn, role, text in turns
            if turn_conv_id == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in conv_turns)
        loss_text = "".join(
            text for *_, role, text in conv_turns if role == "assistant"
        )
        turns_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        expected.append(
            (conv_id, len(conv_turns), turns_digest, len(loss_text), loss_digest)
        )
    assert digests == expected


def test_empty_event_log_returns_no_rows(spark):
    formatted = chat.format_conversations(spark.createDataFrame([], EVENTS_SCHEMA))
    assert conversation_digests(formatted).collect() == []
