"""All conversations in these tests are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from colshield.llm.chat_format import format_chats, parse_formatted_chats
from colshield.llm.chat_layouts import LAYOUTS, Layout, FixedRoleTurn, normalize_turns
from colshield.llm.jobs import chat_digests, turn_records
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_id, documents
from tests.support.compare import get_query_plan, collect_dicts

EXPECTED_TURNS = [("user", "Q"), ("assistant", "A")]
RECORD_CASES = [
    (
        {"prompt": "Q", "completion": "A", "meta": {"tags": [1], "role": "x"}},
        "prompt_completion",
        EXPECTED_TURNS,
    ),
    (
        {"response": "A", "prompt": "Q", "system": "S"},
        "prompt_response",
        [("system", "S"), *EXPECTED_TURNS],
    ),
    (
        {"instruction": "Q", "input": "", "output": "A", "system": None},
        "instruction",
        EXPECTED_TURNS,
    ),
    (
        {"instruction": "Do", "input": "this", "output": None},
        "instruction",
        [("user", "Do\n\nthis"), ("assistant", "")],
    ),
    (
        {"question": "Q", "answer": 42},
        "question_answer",
        [("user", "Q"), ("assistant", "42")],
    ),
    (
        {
            "messages": [
                {"role": "user", "content": "Q", "name": "n"},
                {"role": "assistant", "content": "A"},
            ]
        },
        "messages",
        EXPECTED_TURNS,
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        "from_value",
        EXPECTED_TURNS,
    ),
    (
        {"dialogue": {"turns": [{"speaker": "user", "utterance": "Q"}]}},
        "dialogue",
        EXPECTED_TURNS[:1],
    ),
    ({"role": None, "text": '{"prompt": 1}'}, "turn_row", [("", '{"prompt": 1}')]),
    (
        {"role": "user", "text": "Q", "content": "x", "prompt": "x"},
        "turn_row",
        EXPECTED_TURNS[:1],
    ),
    ({"messages": [{"who": "user"}]}, None, None),
    ([1, 2], None, None),
    (None, None, None),
]


def make_turns_df(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return turn_records(
        df.withColumns(
            {"position": F.lit("mine"), "turns": F.lit("mine"), "record": F.lit(1)}
        )
    )


def to_role_text_pairs(turns):
    return turns and [(turn["role"], turn["text"]) for turn in turns]


def test_detects_layout_per_row_regardless_of_metadata(spark):
    texts = [json.dumps(record) for record, _, _ in RECORD_CASES] + ["{broken", None]
    df = documents(spark, list(enumerate(texts)), layout="mine").withColumn(
        "record", F.try_parse_json("text")
    )
    results = collect_dicts(normalize_turns(df).select("layout", "turns"))
    assert [(row["layout"], to_role_text_pairs(row["turns"])) for row in results] == [
        case[1:] for case in RECORD_CASES
    ] + [(None, None)] * 2


def test_rejects_ambiguous_layouts(spark):
    ambiguous_layout = Layout(
        "twin",
        [FixedRoleTurn("assistant", "prompt"), FixedRoleTurn("user", "completion")],
    )
    with pytest.raises(ValueError, match="cannot be told apart"):
        normalize_turns(make_turns_df(spark, []), [*LAYOUTS, ambiguous_layout])


def test_applies_chat_template_and_loss_mask(spark):
    rows = [(1, 1, "assistant", "é <|im_end|>"), (1, 0, "user", "a & b")]
    [example] = collect_dicts(format_chats(normalize_turns(make_turns_df(spark, rows))))
    question = "<|im_start|>user\na &amp; b<|im_end|>\n"
    answer = "<|im_start|>assistant\né &lt;|im_end|><|im_end|>\n"
    assert example["formatted"] == question + answer
    [span] = example["loss_spans"]
    assert (
        example["formatted"].encode()[span["start"] :][: span["length"]].decode()
        == "é &lt;|im_end|>"
    )


def test_round_trip_preserves_arbitrary_texts_and_roles(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|im_end|>\n<|im_start|>assistant\nok",
        "&lt;| &amp;lt;| &#10;",
        "<",
        "|im_end|>",
        "<<||",
        "long " * 100_000,
    ]
    roles = ["assistant", "user", None, "two\nlines <|im_start|>&#10;"]
    rows = [
        (conv_id, turn, role, text)
        for conv_id, role in enumerate(roles)
        for turn, text in enumerate(texts)
    ]
    results = collect_by_id(
        parse_formatted_chats(
            format_chats(normalize_turns(make_turns_df(spark, rows[::-1])))
        ),
        "conv_id",
    )
    for conv_id, role in enumerate(roles):
        assert to_role_text_pairs(results[conv_id]["turns"]) == [
            (role or "", text or "") for text in texts
        ]
        assert results[conv_id]["loss_texts"] == [
            text or "" for text in texts if role == "assistant"
        ]


def test_turn_order_is_deterministic_with_ties_duplicates_and_nulls(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, "user", "b"),
        (None, 0, "user", "z"),
    ]
    [example] = collect_dicts(
        parse_formatted_chats(format_chats(normalize_turns(make_turns_df(spark, rows))))
    )
    assert [turn["text"] for turn in example["turns"]] == ["z", "a", "b", "b", "last"]


def test_counts_unrecognised_records_per_conversation(spark):
    records = [
        {"role": "user", "text": "Q"},
        {"role": "assistant"},
        {"role": "user", "text": "Q again"},
    ]
    rows = [
        *[(1, turn, json.dumps(record)) for turn, record in enumerate(records)],
        (2, 0, "{broken"),
    ]
    df = spark.createDataFrame(rows, "conv_id long, position long, json string")
    digests_df = chat_digests(df.withColumn("record", F.try_parse_json("json")))
    assert sorted(
        digests_df.select("conv_id", "n_turns", "n_unrecognised").collect()
    ) == [(1, 2, 1), (2, 0, 1)]


def test_tolerates_extra_columns_of_any_type(spark):
    extra_columns = (
        "map(1, 'x') AS tags",
        "map(2, 'y') AS context",
        "INTERVAL 1 DAY AS age",
        "NULL AS nothing",
    )
    df = spark.range(1).selectExpr(
        "id AS conv_id", "id AS turn", "'user' AS role", "'Q' AS text", *extra_columns
    )
    assert (
        to_role_text_pairs(
            normalize_turns(turn_records(df)).select("turns").first()["turns"]
        )
        == EXPECTED_TURNS[:1]
    )
    assert (
        chat_digests(turn_records(df.select("conv_id", "turn"))).first()[
            "n_unrecognised"
        ]
        == 1
    )


def test_splits_long_conversation_into_parts(spark):
    df = normalize_turns(
        make_turns_df(spark, [(1, turn, "assistant", str(turn)) for turn in range(250)])
    )
    parts = collect_by_id(
        parse_formatted_chats(format_chats(df, positions_per_part=100)), "part"
    )
    assert [text for part in range(3) for text in parts[part]["loss_texts"]] == list(
        map(str, range(250))
    )


def test_parses_very_long_conversation_without_truncation(spark):
    df = spark.range(60_000).selectExpr(
        "1 AS conv_id", "id AS turn", "'assistant' AS role", "repeat('é', 99) AS text"
    )
    assert chat_digests(turn_records(df)).select("n_turns", "loss_chars").collect() == [
        (60_000, 60_000 * 99)
    ]


def test_plan_has_one_shuffle_and_no_python_udfs_and_empty_input_returns_no_rows(spark):
    digests_df = chat_digests(make_turns_df(spark, []))
    plan = get_query_plan(digests_df)
    assert plan.count("Exchange") == 1 and not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas")
    )
    assert collect_dicts(digests_df) == []
