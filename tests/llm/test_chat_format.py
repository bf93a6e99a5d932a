"""Tests for chat formatting. All conversation turns are synthetic."""

import json
import random
import re
from dataclasses import asdict, replace
from hashlib import sha256
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_df,
    read_parquet_rows,
)
from tests.support import collect_sorted_tuples, read_parquet_output
from trialsync.cli import main
from trialsync.llm.chat_format import (
    INSTRUCTION_TEMPLATE,
    START,
    ChatTemplate,
    Role,
    digest_conversations,
    format_conversations,
    format_turns,
    loss_spans,
    parse_turns,
)
from trialsync.llm.jobs import JOBS, formatted_chats

SCHEMA = "conv_id long, turn long, role string, text string"
MARKUP_TEMPLATE = ChatTemplate(
    {
        "human": Role("human", (START, "bot")),
        "bot": Role("bot", ("human",), True, True),
    },
    opening="<|open|>{label}\n",
    closing="\n<|close|>\n",
    controls=("<|",),
    escape="$",
    learn_closing=True,
)


def create_conversations_df(spark, chats):
    rows = [
        (conv_id, turn, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat, -2)
    ]
    return create_df(spark, rows[::-1], SCHEMA)


def run_machine(roles):
    state = START
    for turn_no, role in enumerate(roles, start=1):
        rule = INSTRUCTION_TEMPLATE.roles.get(role)
        if rule is None or state not in rule.follows:
            return "OUT_OF_ORDER", turn_no
        state = role
    return "VALID" if state == "assistant" else "UNFINISHED", None


def test_loss_mask_covers_only_assistant_text(spark):
    chat = [("user", "Hi"), ("assistant", r"\### User: </turn>")]
    (row,) = format_conversations(create_conversations_df(spark, [chat])).collect()
    assert [tuple(segment) for segment in row.segments] == [
        ("### User: ", False),
        ("Hi", False),
        ("</turn>\n", False),
        ("### Assistant: ", False),
        (r"\\#\## User: <\/turn>", True),
        ("</turn>\n", False),
    ]
    assert row.formatted == "".join(segment.text for segment in row.segments)


def test_custom_template_can_include_closing_marker_in_loss(spark):
    turns_df = create_conversations_df(spark, [[("human", "<|close|>"), ("bot", "5$")]])
    (row,) = format_conversations(turns_df, MARKUP_TEMPLATE).collect()
    assert (
        row.formatted
        == "<|open|>human\n<$|close|>\n<|close|>\n<|open|>bot\n5$$\n<|close|>\n"
    )
    assert [segment.text for segment in row.segments if segment.loss] == [
        "5$$",
        "\n<|close|>\n",
    ]


def test_role_order_validation_matches_reference_state_machine(spark):
    roles = [*INSTRUCTION_TEMPLATE.roles, "critic"]
    sequences = [
        sequence for length in range(1, 6) for sequence in product(roles, repeat=length)
    ]
    turns_df = create_conversations_df(
        spark, [[(role, "x") for role in sequence] for sequence in sequences]
    )
    rows = collect_sorted_by_id(format_conversations(turns_df), "conv_id")
    assert [(row["verdict"], row["rejected_at"]) for row in rows] == [
        *map(run_machine, sequences)
    ]


@pytest.mark.parametrize("template", [INSTRUCTION_TEMPLATE, MARKUP_TEMPLATE])
def test_turns_round_trip_and_control_strings_are_escaped(spark, template):
    rng = random.Random(0)
    fragments = [
        "#",
        "###",
        "\\",
        "$",
        "</turn",
        "</turn>",
        "<|",
        "close|>",
        "\n",
        ": ",
        "?",
        "é😀",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(1500)
    ] + EDGE_CASE_TEXTS
    roles = [*template.roles, None, "User", "a: b\n</turn>\n%", "?"]
    chats = [[(rng.choice(roles), text) for text in texts[i::300]] for i in range(300)]
    parts_df = format_conversations(create_conversations_df(spark, chats), template)
    rows = collect_sorted_by_id(
        parts_df.withColumn("turns", parse_turns(F.col("formatted"), template)),
        "conv_id",
    )
    for chat, row in zip(chats, rows, strict=True):
        assert row["turns"] == [
            {"role": role or "", "text": text or ""} for role, text in chat
        ]
        escaped_texts = [segment["text"] for segment in row["segments"][1::3]]
        assert not any(
            control in text for text in escaped_texts for control in template.controls
        )


def test_long_conversation_spans_partitions_and_yields_one_digest(
    spark, as_if_large, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    chat = [(("user", "assistant")[i % 2], f"{i}\\") for i in range(400)]
    chat[250:250] = [("assistant", "long " * 200_000)]
    turns_df = create_conversations_df(spark, [chat])
    assert (
        format_turns(turns_df)
        .select(F.spark_partition_id(), "state")
        .distinct()
        .count()
        > 6
    )
    parts_df = format_conversations(turns_df, turns_per_part=100)
    assert collect_sorted_tuples(parts_df, "part", "rejected_at") == [
        *zip(range(1, 6), [None, None, 251, 251, 251])
    ]
    (row,) = digest_conversations(parts_df).collect()
    loss_text = "".join(text for role, text in chat if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in chat)
    assert (row.n_turns, row.loss_chars, row.verdict) == (
        401,
        len(loss_text),
        "OUT_OF_ORDER",
    )
    assert row.loss_sha256 == sha256(loss_text.encode()).hexdigest()
    assert row.turns_sha256 == sha256(transcript.encode()).hexdigest()


def test_handles_nulls_ties_duplicates_and_conflicting_columns(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (None,) * 4,
    ]
    rows += [(2, 0, "user", "twice")] * 2
    conflicting_cols = {
        name: F.lit("own") for name in ("place", "before", "turn_no", "state", "part")
    }
    actual = collect_sorted_by_id(
        format_conversations(
            create_df(spark, rows, SCHEMA).withColumns(conflicting_cols)
        ),
        "conv_id",
    )
    assert actual == collect_sorted_by_id(
        format_conversations(create_df(spark, rows[::-1], SCHEMA, 5)), "conv_id"
    )
    texts = {row["conv_id"]: row["formatted"] for row in actual}
    assert (
        texts[None] == "### ?: </turn>\n" and texts[2] == "### User: twice</turn>\n" * 2
    )
    assert texts[1].endswith("### User: last</turn>\n")


def test_empty_input_returns_no_rows(spark):
    assert not digest_conversations(
        format_conversations(create_df(spark, [], SCHEMA))
    ).collect()


@pytest.mark.parametrize(
    "change",
    [
        {"closing": "\n"},
        {"closing": "###"},
        {"controls": ("#", "</turn>")},
        {"opening": "### {label}"},
        {"roles": {"user": Role("User", ("nobody",))}},
    ],
)
def test_rejects_invalid_template(change):
    with pytest.raises(ValueError):
        replace(INSTRUCTION_TEMPLATE, **change)


def test_job_preserves_all_turns_with_one_shuffle_and_no_python_udfs(
    spark, corpus, capsys
):
    digests_df = digest_conversations(formatted_chats(spark, str(corpus)))
    digests_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    assert digests_df.agg(F.sum("n_turns")).first()[0] == len(
        read_parquet_rows(corpus, "conversations")
    )


def test_loss_spans_match_character_level_mask(spark):
    segment_options = list(product(["", "a😀"], [False, True]))
    cases = [
        list(case)
        for size in range(5)
        for case in product(segment_options, repeat=size)
    ]
    schema = "id int, segments array<struct<text: string, loss: boolean>>"
    spans_df = create_df(spark, enumerate(cases), schema).withColumn(
        "spans", loss_spans(F.col("segments"))
    )
    for row, case in zip(collect_sorted_by_id(spans_df, "id"), cases, strict=True):
        mask = "".join("01"[loss] * len(text) for text, loss in case)
        expected = [match.span() for match in re.finditer("1+", mask)]
        assert [(span["start"], span["end"]) for span in row["spans"]] == expected


def test_parses_and_validates_json_template_config():
    config = json.loads(json.dumps(asdict(MARKUP_TEMPLATE)))
    assert ChatTemplate.declared(config) == MARKUP_TEMPLATE
    with pytest.raises(ValueError, match="controls"):
        ChatTemplate.declared(config | {"controls": "<|"})
    with pytest.raises(TypeError, match="closng"):
        ChatTemplate.declared(config | {"closng": ""})


def test_cli_accepts_custom_template(spark, tmp_path, output):
    chat = [
        ("user", "hi <|end|>"),
        ("assistant", "é😀"),
        ("user", ""),
        ("assistant", None),
    ]
    create_conversations_df(spark, [chat]).write.parquet(
        str(tmp_path / "conversations.parquet")
    )
    markers = {
        "opening": "<|start|>{label}\n",
        "closing": "<|end|>",
        "controls": ["<|"],
    }
    options = ["--template", json.dumps(markers | {"learn_closing": True})]
    main(
        ["formatted_chats", "--source", str(tmp_path), "--output", output, *options],
        JOBS,
    )
    (row,) = read_parquet_output(f"{output}/results/formatted_chats")
    assert row["formatted"].startswith(
        "<|start|>User\nhi <\\|end|><|end|><|start|>Assistant\n"
    )
    loss_texts = [
        row["formatted"][span["start"] : span["end"]] for span in row["loss_spans"]
    ]
    assert (loss_texts, row["verdict"]) == (["é😀<|end|>", "<|end|>"], "VALID")
