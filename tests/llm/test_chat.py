"""Test event replay and rendering of chat logs. All chat turns here are synthetic."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import sha256, collect_sorted_tuples, with_conflicting_columns
from tideway.llm import queries
from tideway.llm.chat import (
    ChatTemplate,
    turns_to_events,
    format_chats,
    compute_chat_digests,
)

EVENTS_SCHEMA = "conv_id long, turn long, message_id int, seq long, kind string, role string, text string"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    *"\\<>[]/s\n",
    "</s>",
    "<s>",
    "[INST]",
    "[/INST]",
    "<</SYS>>",
    "<SYS>>",
    "[TEXT]",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["system", "user", "assistant"]) | ADVERSARIAL_TEXT,
            ADVERSARIAL_TEXT,
        )
    )
)
def test_arbitrary_turns_round_trip_through_template(turns):
    template = ChatTemplate()
    assert (
        list(template.parse("".join("".join(template.render(*turn)) for turn in turns)))
        == turns
    )


def test_applies_deltas_edits_and_regenerations_in_sequence_order(spark):
    events = [
        (1, 0, 0, 1, "message", "user", "Hie"),
        (1, 1, 0, 2, "message", "assistant", None),
        (1, 1, 0, 3, "delta", None, "Wrong"),
        (1, 0, 0, 4, "edit", None, "Hi </s>"),
        (1, 1, 0, 5, "regenerate", None, None),
        (1, 1, 0, 5, "delta", None, "Hé"),
        *[(1, 1, 0, 6, "delta", None, "l")] * 2,
        (1, 1, 0, 7, "delta", None, "l"),
        (1, 1, 0, None, "delta", None, "o"),
        (1, 1, 0, 8, "typing", None, "..."),
        (1, 2, 0, 9, None, "user", "Oops"),
        (1, 2, 0, 10, "delete", None, None),
        (1, 2, 0, 11, "delta", None, "late"),
        (2, 0, 0, 1, "delete", "user", None),
    ]
    random.Random(0).shuffle(events)
    (chat,) = format_chats(
        with_conflicting_columns(
            spark.createDataFrame(events, EVENTS_SCHEMA), "stretch", "part"
        )
    ).collect()
    assert (chat.conv_id, chat.n_turns, chat.formatted) == (
        1,
        2,
        r"[INST]Hi <\/s>[/INST]<s>Héllo</s>",
    )
    assert [chat.formatted[start:end] for start, end in chat.loss_spans] == ["Héllo"]


def test_loss_mask_can_include_closing_tag(spark):
    events_df = turns_to_events(
        spark.createDataFrame(
            [(1, 0, "user", "Hi"), (1, 1, "assistant", "Bye")], TURNS_SCHEMA
        )
    )
    chat = format_chats(events_df, ChatTemplate(train_on_closing=True)).first()
    assert [chat.formatted[start:end] for start, end in chat.loss_spans] == ["Bye</s>"]


def test_splits_large_conversation_without_data_loss(spark):
    turns = [
        (7, turn, ["user", "assistant"][turn % 2], f"[INST] {turn} 🙂")
        for turn in range(-5, 3000)
    ]
    turns.append((7, 3000, "assistant", "long " * 500_000))
    events_df = turns_to_events(spark.createDataFrame(turns, TURNS_SCHEMA))
    parts_df = format_chats(events_df, turns_per_part=100, chars_per_part=1000)
    assert (
        max(n_turns for (n_turns,) in collect_sorted_tuples(parts_df, "n_turns")) < 50
    )
    transcript = "".join(f"{role}\n{text}\n" for _, _, role, text in turns)
    assistant_text = "".join(text for _, _, role, text in turns if role == "assistant")
    assert collect_sorted_tuples(compute_chat_digests(parts_df))[0][:5] == (
        7,
        len(turns),
        sha256(transcript),
        len(assistant_text),
        sha256(assistant_text),
    )


def test_preserves_turns_with_nulls_ties_and_duplicates(spark):
    turns = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, "user", "a"),
    ]
    turns += [(None, 0, None, None), (None, 2, "tool", "42"), (3, 0, "assistant", None)]
    chats_df = format_chats(
        turns_to_events(
            with_conflicting_columns(
                spark.createDataFrame(turns, TURNS_SCHEMA), "kind", "seq"
            )
        )
    )
    assert collect_sorted_tuples(
        compute_chat_digests(chats_df),
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
    ) == [
        (3, 1, sha256("assistant\n\n"), 0),
        (None, 6, sha256("\n\nuser\na\nuser\na\nuser\nb\ntool\n42\nuser\nlast\n"), 0),
    ]
    assert (
        compute_chat_digests(
            format_chats(spark.createDataFrame([], EVENTS_SCHEMA))
        ).count()
        == 0
    )


def test_conversations_table_round_trips(spark, data_dir):
    chats = collect_sorted_tuples(
        queries.formatted_chats(spark, data_dir), "conv_id", "formatted"
    )
    turns = collect_sorted_tuples(
        queries.read(spark, data_dir, "conversations"),
        "conv_id",
        "turn",
        "role",
        "text",
    )
    parsed = [
        (conv_id, *turn)
        for conv_id, text in chats
        for turn in ChatTemplate().parse(text)
    ]
    assert parsed == [(conv_id, role, text) for conv_id, _, role, text in turns]
