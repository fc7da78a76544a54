"""All conversations, tools and arguments in these tests are synthetic."""

import json
import re

import pytest
from pyspark.sql.functions import col, parse_json

from tests.llm.corpus import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import (
    collect_by_key,
    executed_plan,
    make_dataframe,
    collect_records,
    values,
)
from tillroll.llm import tool_calls
from tillroll.llm.json_schema import find_violations
from tillroll.llm.tool_calls import (
    format_conversations,
    link_tool_calls,
    serialise_conversations,
)
from tillroll.operators import skew
from tillroll.storage.scratch import materialize

STOP_SCHEMA = {"required": ["city"], "additionalProperties": {"type": "string"}}
ORDER_SCHEMA = {
    "type": "object",
    "properties": {
        "sku": {"type": "string", "pattern": "^[A-Z]+$"},
        "count": {"type": "integer", "minimum": 1, "maximum": 9},
        "speed": {"enum": ["slow", 2]},
        "stops": {"type": ["array", "null"], "items": STOP_SCHEMA},
    },
    "required": ["sku"],
    "additionalProperties": False,
}
TOOLS = {"order": ORDER_SCHEMA, "ping": {}}


def make_turns(spark, rows):
    return make_dataframe(
        spark, "conv_id long, turn long, role string, text string", rows
    )


def make_conversation(spark, *turns):
    return make_turns(spark, [(1, index, *turn) for index, turn in enumerate(turns)])


def make_tool_call(call_id, *depends_on, name="ping", arguments=None):
    return {
        "name": name,
        "id": call_id,
        "depends_on": depends_on,
        "arguments": arguments,
    }


def make_tool_call_turn(*calls, content=None):
    return "assistant", json.dumps({"tool_calls": calls, "content": content}, indent=1)


def result(call_id, content="done"):
    return "tool", json.dumps({"tool_call_id": call_id, "content": content})


def summarize_turns(linked_df):
    return [
        row[1:] for row in values(linked_df, "position", "role", "call_id", "errors")
    ]


def test_calls_follow_their_dependencies_and_results_follow_their_calls(spark):
    turns_df = make_conversation(
        spark,
        make_tool_call_turn(
            make_tool_call("d", "b", "c"),
            make_tool_call("c", "a"),
            make_tool_call("b", "a"),
            make_tool_call("a"),
            content="Let me see.",
        ),
        *(result(call_id) for call_id in "bdc"),
        ("user", "Well?"),
        result("a"),
    )
    expected_steps = [
        (role, call_id, []) for call_id in "acbd" for role in ("assistant", "tool")
    ]
    assert summarize_turns(link_tool_calls(turns_df, TOOLS)) == [
        ("assistant", None, []),
        *expected_steps,
        ("user", None, []),
    ]


def test_reports_all_link_errors_without_dropping_rows(spark):
    turns_df = make_conversation(
        spark,
        result("a"),
        make_tool_call_turn(
            make_tool_call("x", "y"),
            make_tool_call("y", "x"),
            make_tool_call("a", "later"),
            make_tool_call(None),
            make_tool_call("a", "unknown"),
        ),
        result("a"),
        result("a", "again"),
        ("tool", "not JSON"),
        make_tool_call_turn(
            make_tool_call("later", "a", name="other"),
            make_tool_call("b", arguments="{oops"),
            make_tool_call("c", name="order"),
        ),
    )
    assert summarize_turns(link_tool_calls(turns_df, TOOLS)) == [
        ("tool", "a", ["no earlier call"]),
        ("assistant", "a", ["unmet dependency"]),
        ("tool", "a", []),
        ("assistant", None, ["missing id"]),
        ("assistant", "a", ["repeated id", "unmet dependency"]),
        ("assistant", "x", ["circular dependency", "no result"]),
        ("assistant", "y", ["circular dependency", "no result"]),
        ("tool", "a", ["repeated result"]),
        ("tool", None, ["no earlier call"]),
        ("assistant", "later", ["unknown tool", "no result"]),
        ("assistant", "b", ["arguments are not JSON", "no result"]),
        ("assistant", "c", ["$.sku: missing", "no result"]),
    ]


def test_validates_nested_arguments_against_schema(spark):
    cases = {
        '{"sku": "AB", "count": 9.0, "speed": 2, "stops": null}': [],
        '{"sku": "ab", "count": 0, "speed": "2"}': [
            "$.sku: does not match its pattern",
            "$.count: below 1",
            "$.speed: not an allowed value",
        ],
        '{"sku": null, "count": 9.5}': [
            "$.sku: not of type string",
            "$.count: not of type integer",
            "$.count: above 9",
        ],
        '{"sku": "A", "stops": [{"city": "x"}, {"zip": 1}]}': [
            "$.stops[1].city: missing",
            "$.stops[1].zip: not of type string",
        ],
        '{"other": 1}': ["$.sku: missing", "$.other: not declared"],
        "[1]": ["$: not of type object"],
    }
    validated_df = make_dataframe(spark, "text string", zip(cases)).withColumn(
        "found", find_violations(parse_json("text"), ORDER_SCHEMA)
    )
    assert collect_by_key(validated_df, "text", "found") == cases
    with pytest.raises(ValueError, match="oneOf"):
        find_violations(col("value"), {"oneOf": []})


def test_equivalent_arguments_produce_same_canonical_json(spark):
    variants = [
        {"z": [1.50, {"b": None, "a": "é\n"}], "a": 1},
        '{ "a":1.0, "z" : [1.5, {"a":"\\u00e9\\n","b":null}] }',
    ]
    rows = [
        (conv_id, 0, *make_tool_call_turn(make_tool_call("c", arguments=arguments)))
        for conv_id, arguments in enumerate(variants)
    ]
    linked_df = link_tool_calls(
        make_turns(spark, [*rows, (0, 1, *result("c")), (1, 1, *result("c"))]), TOOLS
    )
    messages = [
        {
            "role": "assistant",
            "tool_calls": [{"id": "c", "name": "ping", "arguments": variants[0]}],
        },
        {"role": "tool", "tool_call_id": "c", "content": "done"},
    ]
    canonical_json = json.dumps(
        {"messages": messages},
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
    )
    assert (
        values(serialise_conversations(linked_df), "n_calls", "json")
        == [(1, canonical_json)] * 2
    )


def test_preserves_content_of_edge_case_turns(spark):
    texts = [*EDGE_CASE_TEXTS, '{"tool_calls": 5}', "{not JSON"]
    rows = [
        (None, index or None, "assistant" if index else None, text)
        for index, text in enumerate(texts)
    ]
    rows += [
        (None, 50, *make_tool_call_turn(make_tool_call("c"))),
        (None, 51, *result("c")),
        (2, 0, "user", "tie"),
        (2, 0, "user", "tied"),
    ]
    serialised_df = serialise_conversations(
        link_tool_calls(with_clashing_columns(make_turns(spark, rows * 2)), TOOLS)
    )
    assert collect_by_key(serialised_df, "conv_id", "n_messages", "errors") == {
        None: (len(texts) + 2, []),
        2: (2, []),
    }
    messages = json.loads(collect_by_key(serialised_df, "conv_id", "json")[None])[
        "messages"
    ]
    assert [message.get("content") for message in messages[:-2]] == texts


@pytest.mark.usefixtures("without_broadcasts")
def test_skewed_conversation_is_sorted_in_blocks_and_split_into_parts(
    spark, writer, monkeypatch
):
    monkeypatch.setattr(skew, "HEAVY_FROM_ROWS", 100)
    turns = []
    for turn in range(40):
        call_ids = [f"{turn}-{index}" for index in range(6)]
        calls = [
            make_tool_call(call_id, *writer.sample(call_ids[:index], index // 2))
            for index, call_id in enumerate(call_ids)
        ]
        turns += [
            make_tool_call_turn(*writer.sample(calls, 6)),
            *map(result, writer.sample(call_ids, 6)),
        ]
    parts = collect_records(
        serialise_conversations(
            link_tool_calls(make_conversation(spark, *turns), TOOLS), 100
        ).orderBy("part")
    )
    assert [(part["n_messages"], part["errors"]) for part in parts] == [
        (100, [])
    ] * 4 + [(80, [])]

    messages = [
        message for part in parts for message in json.loads(part["json"])["messages"]
    ]
    completed_ids = set()
    for call_message, result_message in zip(messages[::2], messages[1::2], strict=True):
        (call,) = call_message["tool_calls"]
        assert call["id"] == result_message["tool_call_id"]
        assert completed_ids >= set(call.get("depends_on", ()))
        completed_ids.add(call["id"])


def test_formatting_uses_one_shuffle_for_all_hash_joins(spark):
    turns_df = materialize(
        make_conversation(
            spark,
            make_tool_call_turn(make_tool_call("b", "a"), make_tool_call("a")),
            result("a"),
            result("b"),
        ),
        "turns",
    )
    plan = executed_plan(format_conversations(turns_df, TOOLS)).partition(
        "== Initial Plan =="
    )[0]
    assert (plan.count("- Exchange "), plan.count("ShuffledHashJoin")) == (1, 4)


@pytest.mark.usefixtures("without_broadcasts")
def test_bucketed_and_skew_handling_paths_produce_same_output(
    spark, writer, monkeypatch
):
    def generate_turn():
        calls = [
            make_tool_call(
                writer.choice([*"abcdefgh", None]), *writer.sample("abcdefghi", n_deps)
            )
            for n_deps in range(3)
        ]
        return writer.choice(
            [
                make_tool_call_turn(*calls),
                result(writer.choice("abcdefghi")),
                ("user", writer.line()),
            ]
        )

    rows = [
        (conv_id, writer.randrange(30), *generate_turn())
        for conv_id in [None] * 60 + [1] * 60 + [2] * 9
    ]
    turns_df = make_turns(spark, rows + rows[::3])
    columns = ("conv_id", "part", "n_calls", "errors", "json")
    bucketed_rows = values(
        serialise_conversations(link_tool_calls(turns_df, TOOLS), 25), *columns
    )
    monkeypatch.setattr(skew, "HEAVY_FROM_ROWS", 50)
    assert values(format_conversations(turns_df, TOOLS, 25), *columns) == bucketed_rows


def test_empty_input_returns_no_rows_and_plans_have_no_python_udfs(spark, monkeypatch):
    plans = []

    def materialize_spy(rows, label):
        plans.append(rows._jdf.queryExecution().toString())
        return materialize(rows, label)

    monkeypatch.setattr(tool_calls, "materialize", materialize_spy)
    serialised_df = serialise_conversations(
        link_tool_calls(make_turns(spark, []), TOOLS)
    )
    assert serialised_df.isEmpty()
    assert not re.search(
        "Python|Pandas|InArrow", "".join([*plans, executed_plan(serialised_df)])
    )
