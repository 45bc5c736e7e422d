"""Tests for conversation repair and rendering. All turns are synthetic."""

import itertools
import random
import re
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from reviewlake.llm import queries
from reviewlake.llm.chat.automaton import RepairCosts
from reviewlake.llm.chat.formatting import format_chats
from reviewlake.llm.chat.rendering import ChatTemplate
from tests.llm.corpus import CONFLICTING_COLUMNS, read_table_rows
from tests.support import records

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": None}
VALID_ROLE_SEQUENCE = re.compile("s?ua([ut]a)*")
COMPACT_TEMPLATE = ChatTemplate("{role[0]}(", ")", "+")


def make_turns(spark, rows: list[tuple]) -> DataFrame:
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return turns_df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def make_turns_from_initials(spark, chats: list[str]) -> DataFrame:
    rows = [
        (conv_id, turn, ROLES[role], str(turn))
        for conv_id, chat in enumerate(chats)
        for turn, role in enumerate(chat)
    ]
    return make_turns(spark, rows)


def collect_transcripts(parts_df: DataFrame) -> dict[int, tuple[str, float]]:
    transcripts = defaultdict(lambda: ("", 0))
    for row in records(parts_df.orderBy("part")):
        text, cost = transcripts[row["conv_id"]]
        transcripts[row["conv_id"]] = text + row["text"], cost + row["repair_cost"]
    return dict(transcripts)


def brute_force_min_cost(chat: str, valid_sequences: list[str]) -> float:
    """Return the minimum repair cost over all valid role sequences and in-order assignments of turns to messages."""
    return min(
        2 * (len(sequence) - len(set(alignment)))
        + (len(alignment) - len(set(alignment)))
        + sum(
            1 if role == "?" else 3 * (role != sequence[index])
            for role, index in zip(chat, alignment, strict=True)
        )
        for sequence in valid_sequences
        for alignment in itertools.combinations_with_replacement(
            range(len(sequence)), len(chat)
        )
    )


def test_job_renders_valid_transcripts_and_preserves_text(spark, corpus_dir):
    transcripts = {
        row["conv_id"]: row
        for row in records(queries.chat_transcripts(spark, corpus_dir))
    }
    turns = read_table_rows(corpus_dir, "conversations")
    assert transcripts.keys() == {turn["conv_id"] for turn in turns}
    assert all(
        (turn["text"] or "") in transcripts[turn["conv_id"]]["text"] for turn in turns
    )
    for row in transcripts.values():
        assert VALID_ROLE_SEQUENCE.fullmatch(
            "".join(message["role"][0] for message in row["messages"])
        )
        contents = [
            (message["role"], row["text"][message["start"] : message["end"]])
            for message in row["messages"]
        ]
        assert row["text"] == "".join(
            f"<|im_start|>{role}\n{content}<|im_end|>\n" for role, content in contents
        )


def test_each_repair_type_produces_expected_text_and_cost(spark):
    expected = {
        "suata": ("s(0)u(1)a(2)t(3)a(4)", 0),
        "uua": ("u(0+1)a(2)", 1),
        "a": ("u()a(0)", 2),
        "uau": ("u(0)a(1)u(2)a()", 2),
        "uasa": ("u(0)a(1)u(2)a(3)", 3),
        "u?ua": ("u(0)a(1)u(2)a(3)", 1),
    }
    turns_df = make_turns_from_initials(spark, list(expected))
    assert collect_transcripts(
        format_chats(turns_df, template=COMPACT_TEMPLATE)
    ) == dict(enumerate(expected.values()))
    assert collect_transcripts(
        format_chats(turns_df, template=COMPACT_TEMPLATE, costs=RepairCosts(merge=9))
    )[1] == ("u(0)a()u(1)a(2)", 2)


def test_repair_cost_matches_brute_force_minimum(spark):
    chats = [
        "".join(roles)
        for length in (1, 2, 3, 4)
        for roles in itertools.product(ROLES, repeat=length)
    ]
    suffixes = [
        "".join(pairs)
        for count in range(3)
        for pairs in itertools.product(["ua", "ta"], repeat=count)
    ]
    valid_sequences = [
        prefix + suffix for prefix in ("ua", "sua") for suffix in suffixes
    ]
    repaired = collect_transcripts(
        format_chats(make_turns_from_initials(spark, chats), template=COMPACT_TEMPLATE)
    )
    assert [repaired[conv_id][1] for conv_id in range(len(chats))] == [
        brute_force_min_cost(chat, valid_sequences) for chat in chats
    ]


def test_splitting_conversation_into_parts_preserves_repair_cost(spark, as_if_large):
    rng = random.Random(1)
    chats = [
        "".join(rng.choices("uuuaaast?", k=length)) for length in [900, *range(1, 40)]
    ]
    turns_df = make_turns_from_initials(spark, chats)
    parts_df = format_chats(
        turns_df, template=COMPACT_TEMPLATE, part_chars=100, fan_in=8
    )
    assert parts_df.agg(F.max("n_turns")).first()[0] <= 4
    unsplit_transcripts = collect_transcripts(
        format_chats(turns_df, template=COMPACT_TEMPLATE)
    )
    for conv_id, (text, cost) in collect_transcripts(parts_df).items():
        assert cost == unsplit_transcripts[conv_id][
            1
        ] and VALID_ROLE_SEQUENCE.fullmatch(re.sub("[^a-z]", "", text))
        assert re.findall(r"\d+", text) == [
            str(turn) for turn in range(len(chats[conv_id]))
        ]


def test_handles_nulls_ties_duplicates_and_oversized_turn(spark):
    long_text = "x" * 3_000_000
    rows = [
        (1, 0, " Human", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, None, "gpt", "z"),
    ]
    rows += [
        (None, 3, None, None),
        (2, 0, "user", long_text),
        (2, 1, "user", "more"),
        (2, 2, "assistant", ""),
    ]
    expected = {
        1: ("u(a+b)a(z)", 1),
        None: ("u()a()", 3),
        2: (f"u({long_text}+more)a()", 1),
    }
    assert (
        collect_transcripts(
            format_chats(make_turns(spark, rows), template=COMPACT_TEMPLATE)
        )
        == expected
    )
