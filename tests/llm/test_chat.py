"""Test reply tree formatting against enumerated root-to-leaf paths. All chat turns are synthetic."""

import random
from statistics import mean

from pyspark.sql import functions as F

from matchledger.llm import chat
from matchledger.llm.queries import conversation_digests
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, sha256, with_conflicting_columns

MESSAGES_SCHEMA = (
    "conv_id int, message_id int, parent_id int, role string, text string, score int"
)
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ADVERSARIAL_FRAGMENTS = [
    "<turn>",
    "</turn>\n",
    "<text>",
    "<",
    "\\",
    "turn>",
    "/",
    "<\\turn>",
    "$1",
    "\n",
    "😀",
]


def collect_formatted_rows(formatted):
    turns = chat.read_turns(F.col("formatted"))
    loss_texts = chat.texts_under(F.col("formatted"), F.col("loss_spans"))
    rows = formatted.select("conv_id", "leaf_id", "rank", turns, loss_texts).collect()
    return [(*row[:3], list(map(tuple, row[3])), row[4]) for row in rows]


def test_selects_top_branches_of_random_trees(make):
    rng, rows, expected = random.Random(11), [], []
    for conv_id in (1, 2, 3, None):
        paths = {None: []}
        for message_id in range(45):
            parent_id = (
                rng.randrange(max(0, message_id - 3), message_id)
                if message_id
                else None
            )
            text = "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randrange(7)))
            role = rng.choice(["user", "assistant", "<text>"])
            row = conv_id, message_id, parent_id, role, text, rng.randrange(2)
            rows.append(row)
            paths[message_id] = [*paths[parent_id], row]
        leaves = paths.keys() - {row[2] for row in rows if row[0] == conv_id}
        scores = {leaf: mean(row[5] for row in paths[leaf]) for leaf in leaves}
        ranked = sorted((-scores[leaf], -len(paths[leaf]), leaf) for leaf in leaves)
        for rank, (_, _, leaf) in enumerate(ranked[:3], 1):
            loss_texts = [row[4] for row in paths[leaf] if row[3] == "assistant"]
            expected.append(
                (conv_id, leaf, rank, [row[3:5] for row in paths[leaf]], loss_texts)
            )
    formatted = chat.format_reply_trees(
        with_conflicting_columns(make(MESSAGES_SCHEMA, rows + rows[:9])), 3
    )
    assert_same_rows(collect_formatted_rows(formatted), expected)


def test_treats_orphans_as_roots_and_excludes_cycles(make):
    edges = [(1, 99), (2, 1), (3, 4), (4, 3), (5, 4), (6, 6), (None, 1)]
    messages = make(MESSAGES_SCHEMA, [(1, *edge, None, None, None) for edge in edges])
    expected = [(1, None, 1, [("", "")] * 2, []), (1, 2, 2, [("", "")] * 2, [])]
    assert_same_rows(
        collect_formatted_rows(chat.format_reply_trees(messages, branches=None)),
        expected,
    )


def test_applies_chat_template_and_handles_empty_input(make):
    rows = [(1, 1, None, "user", r"a<b \n", 0), (1, 2, 1, "assistant", "</turn>", 0)]
    (row,) = chat.format_reply_trees(make(MESSAGES_SCHEMA, rows)).collect()
    assert row.formatted == (
        "<turn>user<text>a<b \\n</turn>\n<turn>assistant<text><\\/turn></turn>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["<\\/turn>"]
    assert chat.format_reply_trees(make(MESSAGES_SCHEMA)).isEmpty()


def test_preserves_all_numbered_turns_in_order(make):
    messages = [
        ("system", "s"),
        *(("assistant", text) for text in EDGE_CASE_TEXTS),
        (None, "x"),
    ]
    rows = [(1, 2 * turn, *message) for turn, message in enumerate(messages)]
    rows += [(1, turn, "user", text) for turn, text in zip([50, 50, 50, None], "aabz")]
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in rows)
    loss_text = "".join(text or "" for text in EDGE_CASE_TEXTS)
    digests = conversation_digests(make(TURNS_SCHEMA, rows[::-1])).drop(
        "formatted_chars"
    )
    assert_same_rows(
        digests, [(1, len(rows), sha256(transcript), len(loss_text), sha256(loss_text))]
    )
