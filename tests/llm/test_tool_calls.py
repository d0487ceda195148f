"""All chat turns in this file are synthetic test data."""

import json
import random
from collections import Counter
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st

from flatledger.llm.json_values import canonical, check_schema, parse, iter_violations
from flatledger.llm.tool_calls import (
    format_conversations,
    link_tool_calls,
    parse_calls,
    serialize_conversations,
)
from tests.llm.corpus import random_text

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TOOL_SCHEMAS = {
    "add": {"type": "object", "properties": {"n": {"type": "integer", "maximum": 9}}}
}


def format_tool_call(call_id, name: str = "add", **fields) -> str:
    return f"<tool_call>{json.dumps({'name': name, 'id': call_id, **fields}, indent=1)}</tool_call>"


def format_tool_response(call_id, content=None) -> str:
    return f"<tool_response>{json.dumps({'id': call_id, 'content': content})}</tool_response>"


def test_json_values_serialize_to_canonical_form():
    value = parse('{"b": [1.0, 1e2, 0.5, -0.0], "a": "\\u00e9\\u001f\\/"}')
    assert canonical(value) == '{"a":"é\\u001f/","b":[1,100,0.5,0]}'


@given(
    st.integers(-(10**130), 10**130),
    st.integers(-400, 400) | st.just(10**9),
    st.integers(0, 3),
)
def test_canonical_numbers_are_lossless_and_unique(digits, exponent, n_zeros):
    text = f"{digits}e{exponent}"
    value = parse(f'{{"n": [{text}]}}')
    assert Decimal(
        canonical(value).removeprefix('{"n":[').removesuffix("]}")
    ) == Decimal(text)
    assert canonical(value) == canonical(
        parse(f'{{"n": [{digits * 10**n_zeros}.0E{exponent - n_zeros}]}}')
    )
    is_integer = exponent >= 0 or digits % 10**-exponent == 0
    assert list(iter_violations(value["n"][0], {"type": "integer"})) == ["$: type"] * (
        not is_integer
    )


def test_numbers_beyond_double_precision():
    assert canonical(
        parse("[1e16, 10000000000000000, 9007199254740993.0]")
    ) == canonical([10**16, 10**16, 2**53 + 1])
    assert list(
        iter_violations(
            parse("0.1000000000000000001"), {"maximum": 0.1, "minimum": 0.1}
        )
    ) == ["$: maximum"]


@pytest.mark.parametrize(
    "text",
    ["NaN", "1e" + "9" * 30, '"\\ud800"', "[" * 100_000, ""],
    ids=lambda text: text[:9],
)
def test_parse_rejects_invalid_or_unserializable_json(text):
    with pytest.raises(ValueError):
        parse(text)


@pytest.mark.parametrize(
    "value, schema, expected",
    [
        (True, {"type": "integer", "minimum": 5}, ["$: type"]),
        (1, {"enum": [True, 2]}, ["$: enum"]),
        (1, {"const": 1.0, "type": ["null", "number"]}, []),
        (
            "ab",
            {"pattern": "^b", "maxLength": 1, "minItems": 5},
            ["$: maxLength", "$: pattern"],
        ),
        (
            [1, "x"],
            {"items": {"anyOf": [{"type": "null"}, {"type": "integer"}]}},
            ["$[1]: anyOf"],
        ),
        (
            {"b": 1},
            {"required": ["a"], "additionalProperties": False},
            ["$.a: required", "$.b: not allowed"],
        ),
        (
            {"a": [3]},
            {"properties": {"a": {"items": {"exclusiveMaximum": 3}}}},
            ["$.a[0]: exclusiveMaximum"],
        ),
    ],
)
def test_reports_schema_violations(value, schema, expected):
    assert list(iter_violations(value, schema)) == expected


def test_rejects_unsupported_schema_keywords():
    with pytest.raises(ValueError, match="oneOf"):
        check_schema({"properties": {"a": {"oneOf": []}}})


@given(st.lists(st.sets(st.integers(0, 7), max_size=2), min_size=8, max_size=8))
def test_wave_equals_longest_dependency_path(dependencies):
    blocks = [
        json.dumps({"id": n, "name": "add", "depends_on": [*deps]})
        for n, deps in enumerate(dependencies)
    ]
    calls = parse_calls(blocks, TOOL_SCHEMAS)
    depths = [0] * 8
    for _ in range(8):
        depths = [
            max((depths[dep] + 1 for dep in deps), default=0) for deps in dependencies
        ]
    assert [
        8 if call["problems"] == ["dependency_cycle"] else call["wave"]
        for call in calls
    ] == depths


def test_orders_messages_links_results_and_reports_problems(spark):
    turns = [
        (0, "tool", format_tool_response("b", {"z": 1.0, "a": 2})),
        (1, "user", f"try {format_tool_call('quoted')}"),
        (
            2,
            "assistant",
            f"Sure.\n{format_tool_call('b', arguments={'x': [{'$ref': 'a'}]})}\n"
            + format_tool_call("a", arguments='{"n": 10}'),
        ),
        (
            2,
            "tool",
            format_tool_response("a", "first")
            + format_tool_response("nobody")
            + "<tool_response>[]",
        ),
        (
            3,
            "assistant",
            format_tool_call("a", depends_on=["b"])
            + format_tool_call("c", "nope", depends_on=["d"])
            + "<tool_call>{",
        ),
        (4, "tool", format_tool_response("a", "second")),
        (None, "assistant", format_tool_call("d", depends_on=["d"])),
        (5, None, None),
    ]
    rows = [(conv_id, *turn) for conv_id in (1, None) for turn in [*turns, *turns[:4]]]
    df = spark.createDataFrame(rows, TURNS_SCHEMA).selectExpr(
        "*", "0 as position", "'mine' as json", "1 as chat"
    )
    actual = link_tool_calls(df, TOOL_SCHEMAS).collect()
    messages, null_id_messages = (
        sorted(row[1:] for row in actual if row.conv_id == conv_id)
        for conv_id in (1, None)
    )
    assert messages == null_id_messages
    assert [message[:6] for message in messages] == [
        (1, 1, "text", None, None, []),
        (2, 2, "text", None, None, []),
        (3, 2, "call", "a", "add", ["invalid_arguments $.n: maximum"]),
        (4, 2, "result", "a", "add", []),
        (5, 2, "call", "b", "add", []),
        (6, 2, "result", "b", "add", []),
        (7, 2, "result", "nobody", None, ["orphan_result"]),
        (8, 2, "result", None, None, ["malformed_result", "orphan_result"]),
        (9, 3, "call", "a", "add", []),
        (
            10,
            3,
            "call",
            "c",
            "nope",
            ["unknown_tool", "unresolved_dependency", "unanswered_call"],
        ),
        (11, 3, "call", None, None, ["malformed_call", "unanswered_call"]),
        (12, 3, "result", "a", "add", []),
        (13, 5, "text", None, None, []),
        (14, None, "call", "d", "add", ["dependency_cycle", "unanswered_call"]),
    ]
    assert [messages[n][6] for n in (1, 2, 5, 11, 12)] == [
        '{"content":"Sure.","role":"assistant"}',
        '{"role":"assistant","tool_call":{"arguments":{"n":10},"id":"a","name":"add"}}',
        '{"content":{"a":2,"z":1},"name":"add","role":"tool","tool_call_id":"b"}',
        '{"content":"second","name":"add","role":"tool","tool_call_id":"a"}',
        '{"content":"","role":null}',
    ]


def test_skewed_conversation_with_repeated_call_id_is_split_without_data_loss(
    spark, split_everything
):
    rows = [
        (1, n, role, text)
        for n in range(20)
        for role, text in [
            ("tool", format_tool_response(0, n)),
            ("assistant", format_tool_call(0)),
        ]
    ]
    rows += [(2, 0, "user", random_text(0, 200_000))]
    parts = sorted(
        format_conversations(
            spark.createDataFrame(rows, TURNS_SCHEMA),
            TOOL_SCHEMAS,
            16,
            gathered_bytes=999,
        ).collect()
    )
    assert [part[:6] for part in parts] == [
        (1, 1, 16, 8, 8, []),
        (1, 2, 16, 8, 8, []),
        (1, 3, 8, 4, 4, []),
        (2, 1, 1, 0, 0, []),
    ]
    assert all(part.json == canonical(parse(part.json)) for part in parts)
    messages = [
        message for part in parts for message in json.loads(part.json)["messages"]
    ]
    assert [message["content"] for message in messages[1::2]] == list(range(20))
    assert messages[-1]["content"] == rows[-1][3]


def generate_edge_case_turns(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    ids = ["a", "b", "c", "", 1, None]

    def random_fragment() -> str:
        call_id = rng.choice(ids)
        deps = rng.sample(ids, rng.randint(0, 2))
        call = format_tool_call(
            call_id,
            rng.choice(["add", "nope"]),
            arguments={"n": rng.randint(8, 10)},
            depends_on=deps,
        )
        return rng.choice(
            [
                call,
                call,
                format_tool_response(call_id, rng.random()),
                format_tool_response(call_id),
                ' "é\x1f ',
                "<tool_call>{",
            ]
        )

    def random_turn() -> tuple:
        role = rng.choice(
            ["assistant", "assistant", "tool", "tool", "user", "other", None]
        )
        text = "".join(random_fragment() for _ in range(rng.randint(0, 4)))
        return (
            rng.choice([None, *range(30)]),
            rng.choice([None, *range(6)]),
            role,
            text or None,
        )

    turns = [random_turn() for _ in range(400)]
    return turns + turns[:40]


def test_grouped_and_distributed_paths_produce_the_same_output(spark):
    df = spark.createDataFrame(generate_edge_case_turns(0), TURNS_SCHEMA)
    grouped_df, distributed_df = (
        link_tool_calls(df, TOOL_SCHEMAS, limit).sort("conv_id", "position")
        for limit in (10**6, 0)
    )
    assert (
        grouped_df.dtypes == distributed_df.dtypes
        and grouped_df.collect() == distributed_df.collect()
    )
    mixed_df = format_conversations(df, TOOL_SCHEMAS, 7, gathered_bytes=4000).sort(
        "conv_id", "part"
    )
    assert (
        mixed_df.collect()
        == serialize_conversations(grouped_df, 7).sort("conv_id", "part").collect()
    )


def test_links_match_brute_force_search(spark):
    """Cover duplicate call IDs, out-of-order results, and strings that contain quotes and block tags."""
    rng = random.Random(7)
    rows = []
    blocks = {"assistant": [], "tool": []}
    noise = [
        "</tool_call>",
        "</tool_response>",
        "<tool_call>",
        '"',
        "\\",
        "\n",
        "}",
        " ",
    ]
    for conv_id, turn in (
        (conv_id, turn) for conv_id in range(40) for turn in range(6)
    ):
        role, text = rng.choice(list(blocks)), ""
        for _ in range(rng.randint(1, 3)):
            call_id, payload = rng.choice("abc"), "".join(
                rng.choices(noise, k=4)
            ) + str(len(blocks[role]))
            blocks[role].append((conv_id, call_id, payload))
            text += (
                format_tool_call(call_id, name=payload)
                if role == "assistant"
                else format_tool_response(call_id, payload)
            )
        rows.append((conv_id, turn, role, text))

    expected, unanswered = Counter(), blocks["assistant"][:]
    for conv_id, call_id, payload in blocks["tool"]:
        matched_call = next(
            (call for call in unanswered if call[:2] == (conv_id, call_id)), None
        )
        unanswered = [call for call in unanswered if call is not matched_call]
        expected[conv_id, matched_call and matched_call[2], payload] += 1
    actual = link_tool_calls(
        spark.createDataFrame(rows, TURNS_SCHEMA), TOOL_SCHEMAS
    ).collect()
    assert (
        Counter(
            (m.conv_id, m.tool, parse(m.json)["content"])
            for m in actual
            if m.kind != "call"
        )
        == expected
    )
    assert {
        (m.conv_id, m.call_id, m.tool)
        for m in actual
        if "unanswered_call" in m.problems
    } == set(unanswered)


def test_unskewed_conversations_are_shuffled_and_parsed_once(spark, capsys):
    format_conversations(
        spark.createDataFrame(generate_edge_case_turns(1), TURNS_SCHEMA), TOOL_SCHEMAS
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == plan.count("ArrowEvalPython") == 1


def test_empty_input(spark):
    assert (
        format_conversations(
            spark.createDataFrame([], TURNS_SCHEMA), TOOL_SCHEMAS
        ).collect()
        == []
    )
    assert (
        serialize_conversations(
            link_tool_calls(spark.createDataFrame([], TURNS_SCHEMA), TOOL_SCHEMAS)
        ).collect()
        == []
    )
