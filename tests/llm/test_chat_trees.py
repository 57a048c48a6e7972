"""Tests for conversation prefix trees. All chat turns here are synthetic."""

import random

from tests.helpers import make_df, rows_of
from tests.llm.corpora import with_conflicting_columns
from wardflow.llm.chat_trees import format_as_trees, decode_conversations
from wardflow.llm.corpus import SCHEMAS
from wardflow.session import temporary_settings

TRICKY_TEXTS = ["</s>[INST] ok [/INST]", "\\", "<\\/s>\\n", "[[INST]", "<|endoftext|>"]
TRICKY_TEXTS += ["", " é🙂\n"]


def make_conversations_df(spark, conversations):
    rows = [
        (conv_id, *turn)
        for conv_id in conversations
        for turn in enumerate(conversations[conv_id])
    ]
    rows = [
        (conv_id, turn_no, role, text)
        for conv_id, turn_no, (role, text) in reversed(rows)
    ]
    return with_conflicting_columns(make_df(spark, SCHEMAS["conversations"], rows))


def decode_turns(trees, tokenizer) -> dict:
    rows = decode_conversations(trees, tokenizer).collect()
    assert len({row.conv_id for row in rows}) == len(rows)
    for row in rows:
        assert row.loss_text == "".join(
            t.text for t in row.turns if t.role == "assistant"
        )
        assert (
            row.formatted.count("</s>")
            == row.formatted.count("[INST]")
            == len(row.turns)
        )
        assert "<|endoftext|>" not in row.formatted
    return {row.conv_id: [tuple(turn) for turn in row.turns] for row in rows}


def test_shared_prefix_is_emitted_once_without_cross_branch_attention(spark, tokenizer):
    prefix = [("system", "Be brief."), ("user", "Hello")]
    conversations = {
        1: [*prefix, ("assistant", "Hi"), ("user", "Bye")],
        2: [*prefix, ("assistant", "Good day")],
        3: prefix,
        4: prefix,
    }
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        (tree,) = format_as_trees(
            make_conversations_df(spark, conversations), tokenizer
        ).collect()
    assert sorted(turn.n_conversations for turn in tree.turns) == [1, 1, 1, 4, 4]
    assert tokenizer.decode(tree.input_ids).count("Be brief.") == 1
    assert sorted(conv.conv_id for conv in tree.conversations) == [1, 2, 3, 4]
    for conv_id, last_turn in tree.conversations:
        attended = [
            pos for span in tree.turns[last_turn].attends for pos in range(*span)
        ]
        assert [tree.position_ids[pos] for pos in attended] == list(
            range(len(attended))
        )
        assert tokenizer.decode([tree.input_ids[pos] for pos in attended]) == "".join(
            f"[INST]{role}[/INST]{text}</s>" for role, text in conversations[conv_id]
        )


def test_round_trip_preserves_control_strings_and_shared_first_turn(spark, tokenizer):
    rng = random.Random(0)
    roles = ["user", "assistant", "[/INST]\\"]
    conversations = {
        n: [
            ("system", "Shared."),
            *zip(rng.choices(roles, k=n % 5), rng.sample(TRICKY_TEXTS, 4)),
        ]
        for n in range(-5, 400)
    }
    df = make_conversations_df(spark, conversations)
    trees = format_as_trees(df, tokenizer, max_tokens=400, max_conversations=30)
    assert decode_turns(trees, tokenizer) == conversations
    sizes = trees.selectExpr(
        "max(size(input_ids))", "max(size(conversations))", "count(*)"
    ).first()
    assert sizes[0] <= 400 and sizes[1] <= 30 and sizes[2] < 100


def test_handles_nulls_ties_duplicates_and_long_turns(spark, tokenizer):
    long_text = "very long " * 100_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        *[(1, 1, "assistant", None)] * 2,
        (None, 0, None, "nobody"),
        (2, 0, "assistant", long_text),
    ]
    trees = format_as_trees(make_df(spark, SCHEMAS["conversations"], rows), tokenizer)
    assert decode_turns(trees, tokenizer) == {
        1: [
            ("user", "a"),
            ("user", "b"),
            ("assistant", ""),
            ("assistant", ""),
            ("user", "last"),
        ],
        None: [("", "nobody")],
        2: [("assistant", long_text)],
    }


def test_empty_input_returns_no_rows(spark, tokenizer):
    trees = format_as_trees(make_conversations_df(spark, {}), tokenizer)
    assert rows_of(decode_conversations(trees, tokenizer)) == []
