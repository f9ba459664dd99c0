"""All messages in these tests are synthetic."""

import random

import pyarrow as pa
import pytest

from barhouse.llm.queries import read_corpus_table
from barhouse.llm.quotations import (
    MAX_IN_MEMORY_BYTES,
    format_conversations,
    link_replies,
)
from barhouse.llm.quote_parsing import Message, hash_passages
from barhouse.llm.reply_trees import depth_first_order
from tests.llm.corpora import LONG_TEXT, generate_text, table

THREAD = [
    (
        1,
        0,
        "user",
        "Which oil is best for frying? I cook on gas.\n\nAnd how hot should it be?",
    ),
    (
        1,
        1,
        "assistant",
        "On Monday, Kim wrote:\n> which OIL is best\n> for frying?\n\nPeanut oil.",
    ),
    (1, 2, "assistant", "> And how hot should it be?\nAbout 180 degrees."),
    (
        1,
        3,
        "user",
        "> > Which oil is best for frying? I cook on gas.\n> Peanut oil.\nI am allergic.",
    ),
    (1, 4, "assistant", "Then take rapeseed."),
    (1, 5, "user", "Thanks!\n\n>About 180 degrees.\n\nIs that Celsius?"),
    (2, 0, "user", "> Peanut oil.\nI read that elsewhere."),
]


def _make_messages(spark, rows):
    return table(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    ).repartition(3)


BOTH_PLANS = pytest.mark.parametrize("gathered_bytes", [MAX_IN_MEMORY_BYTES, 0])


def test_nested_quotes_are_parsed_by_level():
    message = Message(
        "Ann wrote:\n> Bo wrote:\n>> Deep, DEEP\n> > down.\n> Mid.\n\nMine: 2 > 1\n"
    )
    assert (message.text, message.own_passages()) == (
        "Mine: 2 > 1",
        set(hash_passages(["mine 2 1"])),
    )
    assert [
        (quote.level, quote.lines | quote.sentences) for quote in message.quotes
    ] == [
        (2, hash_passages(["deep deep", "deep deep down", "down"])),
        (1, hash_passages(["mid"])),
    ]
    assert (
        Message("\nAs she wrote:\n\n  plain \n").text == "\nAs she wrote:\n\n  plain \n"
    )


@pytest.mark.parametrize(
    "own",
    [
        ">5 items failed",
        ">= 3 is fine",
        "```python\n>>> print(1)\n```",
        "~~~~\n```\n~~~\n> ls\n~~~~",
        "```x```",
    ],
)
def test_code_and_comparisons_are_not_parsed_as_quotes(own):
    assert Message(f"> before\n{own}\n> after").text == own


def test_quote_is_unresolved_unless_fully_matched():
    origins = dict.fromkeys(Message("One thing. Another thing.").own_passages(), 4)
    quotes = ["> One\n> thing.", "Bo wrote:\n> Another thing. And my own.", ">>> ..."]
    assert Message("\n\n".join(quotes)).trace(origins) == (4, 1, quotes[1:])


def test_both_plans_recover_random_reply_trees_without_losing_text(spark):
    rng, rows, expected = random.Random(1), [], []
    for conv_id in range(30):
        raw_texts, paths, ground_truth = [], [], []
        for turn in range(1 + conv_id):
            body = f"{generate_text(100 * conv_id + turn, 12, per_line=6)}."
            parent = rng.randrange(turn) if turn else None
            unresolved_quotes = [f"> Heard elsewhere {turn}"] * (turn == conv_id)
            quoted = (
                []
                if parent is None
                else ["> " + raw_texts[parent].replace("\n", "\n> ")]
            )
            raw_texts.append("\n\n".join([*quoted, body, *unresolved_quotes]))
            paths.append((*(paths[parent] if turn else ()), turn))
            ground_truth.append((body, parent, unresolved_quotes))
            rows.append((conv_id, turn, "user", raw_texts[-1]))
        positions = [sorted(paths).index(path) + 1 for path in paths]
        for turn, (body, parent, unresolved_quotes) in enumerate(ground_truth):
            reply_fields = (
                positions[parent] if turn else None,
                len(paths[turn]) - 1,
                len(paths[turn]) - 1,
            )
            expected.append(
                (
                    conv_id,
                    positions[turn],
                    turn,
                    "user",
                    body,
                    *reply_fields,
                    unresolved_quotes,
                )
            )
    assert sorted(
        link_replies(_make_messages(spark, rows), gathered_bytes=20_000).collect()
    ) == sorted(expected)


def test_sample_conversations_round_trip_in_turn_order(spark, corpus_dir):
    messages = read_corpus_table(spark, corpus_dir, "conversations").select(
        "conv_id", "turn", "role", "text"
    )
    chats = sorted(format_conversations(link_replies(messages)).collect())
    actual = [
        (chat.conv_id, message.turn, message.role, message.text)
        for chat in chats
        for message in chat.messages
    ]
    assert actual == sorted(messages.collect())


@BOTH_PLANS
def test_replies_are_ordered_under_quoted_messages(spark, gathered_bytes):
    linked = link_replies(_make_messages(spark, THREAD), gathered_bytes)
    rows = sorted(
        linked.select(
            "conv_id", "position", "turn", "reply_to", "depth", "n_quoted", "text"
        ).collect()
    )
    assert rows == [
        (1, 1, 0, None, 0, 0, THREAD[0][3]),
        (1, 2, 1, 1, 1, 1, "Peanut oil."),
        (1, 3, 3, 2, 2, 2, "I am allergic."),
        (1, 4, 4, 3, 3, 0, "Then take rapeseed."),
        (1, 5, 2, 1, 1, 1, "About 180 degrees."),
        (1, 6, 5, 5, 2, 1, "Thanks!\nIs that Celsius?"),
        (2, 1, 0, None, 0, 0, "I read that elsewhere."),
    ]
    parts = {
        (row.conv_id, row.part): row
        for row in format_conversations(linked, 4).collect()
    }
    turns = {
        key: [message.turn for message in row.messages] for key, row in parts.items()
    }
    assert turns == {(1, 0): [0, 1, 3, 4], (1, 1): [2, 5], (2, 0): [0]}
    expected_text = "<|assistant|>\nAbout 180 degrees.\n<|end|>\n<|user|>\nThanks!\nIs that Celsius?\n<|end|>"
    assert parts[1, 1].text == expected_text


def test_deep_wide_and_random_trees_are_traversed_depth_first(spark, many_tasks):
    rng = random.Random(1)
    shapes = {
        "chain": lambda node: node - 1,
        "star": lambda node: min(node - 1, 1),
        "random": rng.randrange,
    }
    rows = [
        (tree, node, get_parent(node))
        for tree, get_parent in shapes.items()
        for node in range(1, 301)
    ]
    expected = []
    for tree in shapes:
        paths = {0: ()}
        for _, node, parent in (row for row in rows if row[0] == tree):
            paths[node] = (*paths[parent], node)
        expected += [
            (tree, path[-1], pos, len(path) - 1)
            for pos, path in enumerate(sorted(paths.values())[1:], 1)
        ]
    nodes = table(spark, rows, tree=pa.string(), node=pa.int64(), parent=pa.int64())
    assert sorted(depth_first_order(nodes, nodes_per_block=64).collect()) == sorted(
        expected
    )


@BOTH_PLANS
def test_edge_case_rows(spark, no_broadcasts, gathered_bytes):
    rows = [
        (1, 0, "user", LONG_TEXT),
        (1, 0, "user", LONG_TEXT),
        (1, 1, "user", "b"),
        (1, 1, "user", "a\n> b"),
        (1, None, None, "> " + LONG_TEXT.replace("\n", "\n> ")),
        (None, 5, "user", None),
    ]
    messages = _make_messages(spark, rows).selectExpr(
        "*", "1 AS tree", "2 AS node", "3 AS position", "4 AS rank"
    )
    linked = link_replies(messages, gathered_bytes)
    assert {
        (row.conv_id, row.position): (row.turn, row.text, row.reply_to)
        for row in linked.collect()
    } == {
        (1, 1): (0, LONG_TEXT, None),
        (1, 2): (1, "a", 1),
        (1, 3): (1, "b", 2),
        (1, 4): (None, "", 1),
        (None, 1): (5, "", None),
    }
    assert (
        format_conversations(linked)
        .filter("conv_id = 1")
        .first()
        .text.endswith("<|unknown|>\n\n<|end|>")
    )
    assert format_conversations(link_replies(_make_messages(spark, []))).isEmpty()
