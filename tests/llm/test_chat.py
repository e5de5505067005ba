"""All chat turns in these tests are synthetic."""

import hashlib
import random
from collections import defaultdict

from tests.llm.corpora import with_conflicting_columns
from wearline.llm.chat import ChatTemplate, format_conversations
from wearline.llm.queries import formatted_conversations, read_corpus_table
from wearline.operators.lookups import create_local_table


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        create_local_table(
            spark, rows, "conv_id long, turn long, role string, text string"
        )
    )


def reference_format(rows) -> dict[int, tuple[str, list[str]]]:
    turns_by_id = defaultdict(set)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            digest = hashlib.md5((text or "").encode()).hexdigest()
            turns_by_id[conv_id].add(
                (
                    -(2**63) if turn is None else turn,
                    role or "unknown",
                    digest,
                    text or "",
                )
            )
    conversations = {
        conv_id: [(role, text) for _, role, _, text in sorted(turns)]
        for conv_id, turns in turns_by_id.items()
    }
    return {
        conv_id: (
            "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns),
            [f"{text}<|im_end|>\n" for role, text in turns if role == "assistant"],
        )
        for conv_id, turns in conversations.items()
        if not any(
            other[: len(turns)] == turns and (len(other) > len(turns) or id_ < conv_id)
            for id_, other in conversations.items()
        )
    }


def join_conversation_parts(formatted_df) -> dict[int, tuple[str, list[str]]]:
    conversations = defaultdict(lambda: ("", []))
    for row in sorted(formatted_df.collect()):
        text, loss_texts = conversations[row.conv_id]
        conversations[row.conv_id] = text + row.text, loss_texts + [
            row.text[start:end] for start, end in row.loss_spans
        ]
    return conversations


def test_deduplicates_conversation_prefixes_and_keeps_branches(spark):
    turns = [("user", "Hi"), ("assistant", "Héllo"), ("user", "Bye")]
    logs = {
        1: turns[:1],
        2: turns[:2],
        4: turns,
        5: turns,
        3: [turns[0], ("assistant", "Yo")],
        6: [turns[1], turns[0]],
    }
    rows = [
        (conv_id, conv_id * turn, *message)
        for conv_id, log in logs.items()
        for turn, message in enumerate(log)
    ]
    actual = format_conversations(
        make_turns_df(spark, rows), ChatTemplate("", ": ", "|")
    )
    assert sorted(
        (*row[:4], list(map(tuple, row.loss_spans))) for row in actual.collect()
    ) == [
        (3, 0, 2, "user: Hi|assistant: Yo|", [(20, 23)]),
        (4, 0, 3, "user: Hi|assistant: Héllo|user: Bye|", [(20, 26)]),
        (6, 0, 2, "assistant: Héllo|user: Hi|", [(11, 17)]),
    ]


def test_edge_cases_and_multipart_conversations_match_brute_force(spark, at_scale):
    rng = random.Random(5)
    rows = [
        (
            conv_id,
            turn + conv_id % 3,
            ("user", "assistant")[turn % 2],
            rng.choice(["yes", "yes", "yes", "nö"]),
        )
        for conv_id in range(150)
        for turn in range(rng.randint(1, 9))
    ]
    rows += [
        (conv_id, turn, "assistant", "again")
        for conv_id, n_turns in ((200, 400), (201, 398))
        for turn in range(n_turns)
    ]
    rows += [
        (300, None, None, None),
        (300, -1, "user", ""),
        (300, 0, "user", "b"),
        (300, 0, "user", "a"),
        (None, 0, "user", "x"),
    ]
    rows += [(301, 0, "assistant", "long 😀" * 50_000), *rows[:40]]
    assert join_conversation_parts(
        format_conversations(make_turns_df(spark, rows), part_turns=4)
    ) == reference_format(rows)


def test_query_matches_brute_force(spark, sample_dir):
    rows = read_corpus_table(spark, sample_dir, "conversations").collect()
    assert join_conversation_parts(
        formatted_conversations(spark, sample_dir)
    ) == reference_format(rows)


def test_empty_table(spark):
    assert format_conversations(make_turns_df(spark, [])).count() == 0
