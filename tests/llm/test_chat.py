"""Test chat formatting on synthetic turns: the role state machine, loss mask and round trips."""

import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from forgeboard.llm.chat import (
    ORDER,
    format_conversations,
    parse_conversations,
    validate_conversations,
)
from forgeboard.llm.chat_template import ROLES, ChatTemplate, Role
from forgeboard.operators.frames import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, generate_prose, with_conflicting_columns
from tests.support import collect_sorted

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")
ROLE_NAMES = {
    "s": "system",
    "u": "user",
    "a": "assistant",
    "t": "tool",
    "x": "stranger",
}
OVERLAPPING_MARKERS = ChatTemplate(ROLES, "", "<<", "<>", "><", "")


def compute_expected_digests(conv_id, turns):
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    loss_text = "".join(text or "" for role, text in turns if role == "assistant")
    turns_digest, loss_digest = (
        sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return conv_id, len(turns), turns_digest, len(loss_text), loss_digest


def collect_segments(formatted_df):
    return [
        tuple(segment)
        for row in formatted_df.orderBy(*ORDER).collect()
        for segment in row.segments
    ]


def test_formats_conversation_as_segments_with_loss_mask(spark):
    turns_df = create_local_df(
        spark, TURNS_SCHEMA, [(1, 1, "assistant", "a\\b"), (1, 0, "user", "hi </s>")]
    )
    assert collect_segments(format_conversations(turns_df)) == [
        ("<s>", False),
        ("<|im_start|>user<|im_sep|>", False),
        ("hi <\\/s>", False),
        ("<|im_end|>", False),
        ("<|im_start|>assistant<|im_sep|>", False),
        ("a\\\\b", True),
        ("<|im_end|>", False),
        ("</s>", False),
    ]


def test_template_configures_markers_and_loss_mask(spark):
    roles = {"bot": Role(("bot",), may_start=True, loss=("content", "footer"))}
    template = ChatTemplate(roles, "", "[[", "]]", ";;", "", ())
    formatted_df = format_conversations(
        create_local_df(spark, TURNS_SCHEMA, [(1, 0, "bot", "x;")]), template
    )
    assert collect_segments(formatted_df)[1:-1] == [
        ("[[bot]]", False),
        ("x;\\", True),
        (";;", True),
    ]
    with pytest.raises(ValueError, match="not declared"):
        ChatTemplate({"bot": Role(("nobody",))})


@pytest.mark.parametrize("template", [ChatTemplate(), OVERLAPPING_MARKERS])
def test_escaping_prevents_marker_injection(spark, template):
    rng = random.Random(0)
    fragments = [*template.controls, "\\", "<", ">", "|", "<|im_", "\n", "$0"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 7))) for _ in range(600)]
    turns = [(rng.choice(["assistant", text]), text) for text in texts]
    turns_df = create_local_df(
        spark, TURNS_SCHEMA, [(1, n, *turn) for n, turn in enumerate(turns)]
    )

    escaped = [
        row[0] for row in turns_df.select(template.escape(col("text"))).collect()
    ]
    assert not any(control in text for text in escaped for control in template.controls)
    parsed_df = parse_conversations(format_conversations(turns_df, template), template)
    assert collect_sorted(parsed_df, *DIGEST_COLUMNS) == [
        compute_expected_digests(1, turns)
    ]


@pytest.mark.parametrize("chunk_turns", [2, 4096])
def test_validation_matches_sequential_state_machine(spark, chunk_turns):
    rng = random.Random(1)
    role_sequences = ["sua", "uauau", "uatta", "a", "uu", "uas"]
    role_sequences += [
        "".join(rng.choices("suaauutx", k=rng.randint(1, 7))) for _ in range(100)
    ]
    rows = [
        (conv_id, n - 2, ROLE_NAMES[code], "")
        for conv_id, sequence in enumerate(role_sequences)
        for n, code in enumerate(sequence)
    ]

    def run_state_machine(sequence):
        allowed_roles = [name for name, role in ROLES.items() if role.may_start]
        n_violations = 0
        for name in map(ROLE_NAMES.get, sequence):
            n_violations += name not in allowed_roles
            allowed_roles = ROLES[name].followed_by if name in ROLES else ()
        return n_violations, n_violations == 0, sequence[-1] == "a"

    result_df = validate_conversations(
        create_local_df(spark, TURNS_SCHEMA, rows), chunk_turns=chunk_turns
    )
    assert collect_sorted(result_df) == [
        (conv_id, *run_state_machine(sequence))
        for conv_id, sequence in enumerate(role_sequences)
    ]


def test_edge_case_turns_are_ordered_deterministically(spark):
    texts = [*EDGE_CASE_TEXTS, generate_prose(200_000, 0)]
    rows = [(1, n, "assistant", text) for n, text in enumerate(texts)]
    rows += [
        (2, None, "user", "last"),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 0, None, "z"),
    ]
    rows += [(None, 0, "user", "twice")] * 2
    turns_df = with_conflicting_columns(
        create_local_df(spark, TURNS_SCHEMA, rows),
        "section segments count chunk in_order",
    )
    parsed_df = parse_conversations(format_conversations(turns_df))
    assert collect_sorted(parsed_df, *DIGEST_COLUMNS) == [
        compute_expected_digests(None, [("user", "twice")] * 2),
        compute_expected_digests(1, [("assistant", text) for text in texts]),
        compute_expected_digests(
            2, [(None, "z"), ("user", "a"), ("user", "b"), ("user", "last")]
        ),
    ]
    assert parsed_df.where("in_order").isEmpty()


def test_conversation_can_span_multiple_batches(spark):
    turns = [(("user", "assistant")[n % 2], f"turn {n}") for n in range(25_000)]
    turns_df = create_local_df(
        spark, TURNS_SCHEMA, [(7, n, *turn) for n, turn in enumerate(turns)]
    )
    parsed_df = parse_conversations(format_conversations(turns_df.repartition(4)))
    assert collect_sorted(parsed_df, *DIGEST_COLUMNS, "in_order", "finished") == [
        (*compute_expected_digests(7, turns), True, True)
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        parse_conversations(
            format_conversations(create_local_df(spark, TURNS_SCHEMA, []))
        ).collect()
        == []
    )
