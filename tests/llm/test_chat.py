"""Test that formatted conversations round-trip exactly for arbitrary text. All turns are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql.functions import lit

from tabweave.llm import chat
from tabweave.llm.jobs import audit_conversations

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("template", [chat.INSTRUCTION_TAGS, chat.CHAT_MARKUP])
def test_adversarial_and_edge_case_turns_round_trip(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        "&#60;",
        "&#38;",
        "&#91;",
        "&",
        "#60;",
        "<",
        "[",
        "/s>",
        "\n",
        "\\",
        "$1",
        "😀",
        " ok",
    ]
    roles = ["user", "assistant", "assistant", None, "odd\n[/INST]role"]
    rows = [
        (
            rng.choice([None, *range(30)]),
            rng.choice([None, -1, 0, 1, 2, 700]),
            rng.choice(roles),
            text,
        )
        for text in [
            None,
            "",
            "<[ " * 100_000,
            *("".join(rng.choices(fragments, k=4)) for _ in range(400)),
        ]
    ]
    rows += rows[:20]
    expected = {}
    for conv_id in {row[0] for row in rows}:
        conv_turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for i, turn, role, text in rows
            if i == conv_id
        )
        loss_text = "".join(
            text for *_, role, text in conv_turns if role == "assistant"
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in conv_turns)
        expected[conv_id] = (
            len(conv_turns),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
        )
    turns = spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(
        {"part": lit("x"), "body": lit(1)}
    )
    assert {
        row[0]: row[1:5] for row in audit_conversations(turns, template).collect()
    } == expected


def test_escaping_is_minimal_and_limited_to_conflicting_turns(spark):
    rows = [
        (1, 0, "user", "a < b & [c]"),
        (1, 1, "assistant", "é</s> & <"),
        (1, 2, "assistant", "&#60; <"),
    ]
    [row] = chat.format_conversations(
        spark.createDataFrame(rows, TURNS_SCHEMA)
    ).collect()
    assert row.formatted == (
        "<s>[INST]user[/INST]a < b & [c]</s>"
        "<s>[INST]assistant[/INST]é&#60;/s> & <</s>"
        "<s>[INST]assistant[/INST]&#38;#60; &#60;</s>"
    )
    assert [row.formatted[start : start + n] for start, n in row.loss_spans] == [
        "é&#60;/s> & <",
        "&#38;#60; &#60;",
    ]
    assert row.n_escaped == 2


def test_long_conversation_is_split_into_parts_without_python_udfs(spark):
    turns = spark.range(1000).selectExpr(
        "1L AS conv_id", "id AS turn", "'user' AS role", "string(id) AS text"
    )
    formatted = chat.format_conversations(turns, turns_per_part=100)
    parts = [row.formatted for row in formatted.orderBy("part").collect()]
    assert len(parts) == 10 and "".join(parts) == "".join(
        f"<s>[INST]user[/INST]{i}</s>" for i in range(1000)
    )
    plan = formatted._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_malformed_text_parses_to_null(spark):
    malformed = [
        "x<s>[INST]user[/INST]a</s>",
        "<s>[INST]user[/INST]a</s>x",
        "<s>[INST]user[/INST]<s></s>",
    ]
    assert (
        spark.range(1)
        .select(*(chat.INSTRUCTION_TAGS.parse(lit(x)) for x in malformed))
        .first()
        == (None,) * 3
    )


def test_empty_input_returns_no_rows_and_invalid_template_raises(spark):
    assert audit_conversations(spark.createDataFrame([], TURNS_SCHEMA)).collect() == []
    with pytest.raises(ValueError, match="control string"):
        chat.ChatTemplate("<a>", ":", "\n", ("<a>",))
