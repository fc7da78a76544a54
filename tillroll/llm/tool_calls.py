"""Order tool-use conversations for model training and serialise them as canonical JSON.

A turn has ``conv_id``, ``turn``, ``role`` and ``text``. Two kinds of turn have a JSON object as their text:

    assistant   {"content": ..., "tool_calls": [{"id": ..., "name": ..., "arguments": {...}, "depends_on": [ids]}]}
    tool        {"tool_call_id": ..., "content": ...}

Each call becomes a message that follows the calls it depends on and is directly followed by its result. Invalid
messages are annotated with errors rather than dropped. Only built-in Spark functions are used.

Turns are shuffled once, into buckets of whole conversations, and every later join and sort stays inside a
bucket. A conversation that is too long for one task goes through the same steps, distributed across many tasks.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_size,
    array_sort,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    floor,
    lit,
    pmod,
    posexplode,
    size,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tillroll.llm.json_schema import Schema, error_if, find_violations
from tillroll.operators.joins import lookup_join
from tillroll.operators.ordered_scan import Scanner, block_scan, row_number, window_scan
from tillroll.operators.skew import Transform, route_by_skew, shuffle_partitions
from tillroll.storage.scratch import materialize

MESSAGES_PER_PART = 512

# Spark reuses the bucket partitioning for any join, window or aggregate whose keys include the bucket.
_CONVERSATION_KEY = ["bucket", "conversation"]
_MESSAGE_KEY = [*_CONVERSATION_KEY, "place"]
_CALL_KEY = [*_CONVERSATION_KEY, "call_id"]

_CALL_SCHEMA = (
    "struct<id: string, name: string, arguments: string, depends_on: array<string>>"
)


def link_tool_calls(turns: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Link tool calls to their results and return one row per message.

    The columns are ``conv_id``, ``position`` (zero-based), ``turn``, ``role``, ``call_id``, ``errors`` and ``json``.
    ``tools`` gives the JSON Schema of each tool's arguments, which a call may also hold as a JSON string. Within a
    conversation, an id resolves to the first call that uses it, and that call is linked to the first later result
    with the same id. The errors are:

    - on a call: ``unknown tool``, ``arguments are not JSON``, schema violations, ``missing id``, ``repeated id``,
      ``no result``, ``unmet dependency`` (unknown, or in a later turn) and ``circular dependency``;
    - on a result, which then stays in its own turn: ``no earlier call`` and ``repeated result``.

    Any other text, including null, is a plain message. Identical rows are deduplicated. Distinct rows with the same
    turn number are all kept, ordered by hash, and a null turn sorts first. Rows with a null ``conv_id``
    form one conversation. Other columns are ignored.
    """
    columns = (
        "conversation.conv_id",
        "position",
        "place.turn",
        "role",
        "call_id",
        "errors",
        "json",
    )
    return _link_and_transform(turns, tools, lambda messages: messages.select(*columns))


def serialise_conversations(
    messages: DataFrame, messages_per_part: int = MESSAGES_PER_PART
) -> DataFrame:
    """Serialise linked messages as compact, key-sorted ``{"messages":[...]}`` JSON, with message and call counts.

    Returns one row per ``conv_id`` and zero-based ``part``. Conversations longer than ``messages_per_part`` are
    split into multiple parts to bound the row size.
    """
    return _serialise_messages(
        messages.withColumn("conversation", _conversation_struct()),
        ["conversation"],
        messages_per_part,
    )


def format_conversations(
    turns: DataFrame,
    tools: Mapping[str, Schema],
    messages_per_part: int = MESSAGES_PER_PART,
) -> DataFrame:
    """Equivalent to ``link_tool_calls`` followed by ``serialise_conversations``, without a shuffle between the two."""
    return _link_and_transform(
        turns,
        tools,
        lambda messages: _serialise_messages(
            messages, _CONVERSATION_KEY, messages_per_part
        ),
    )


def _link_and_transform(
    turns: DataFrame, tools: Mapping[str, Schema], transform: Transform
) -> DataFrame:
    """Apply ``transform`` to the linked and numbered messages while they are still partitioned by bucket."""
    n_buckets = shuffle_partitions(turns.sparkSession)

    def process_bucketed(df: DataFrame) -> DataFrame:
        messages = _build_messages(df.repartitionById(n_buckets, "bucket"), tools)
        return transform(
            _link_and_number_messages(
                messages, partial(window_scan, group_by=_CONVERSATION_KEY)
            )
        )

    def process_skewed(df: DataFrame) -> DataFrame:
        messages = materialize(_build_messages(df, tools), "messages")
        return transform(
            _link_and_number_messages(
                messages, partial(block_scan, group_by=_CONVERSATION_KEY)
            )
        )

    # A nullable join key would add a null filter to one side of each join, forcing a separate shuffle for that side.
    bucket = coalesce(pmod(F.hash("conv_id"), lit(n_buckets)), lit(0)).alias("bucket")
    return route_by_skew(
        turns.select(bucket, "conv_id", "turn", "role", "text"),
        ["conv_id"],
        process_bucketed,
        process_skewed,
    )


def _serialise_messages(
    messages: DataFrame, conversation_key: Sequence[str], messages_per_part: int
) -> DataFrame:
    sorted_messages = array_sort(collect_list(struct("position", "json", "errors")))
    parts = messages.groupBy(
        *conversation_key, floor(col("position") / messages_per_part).alias("part")
    ).agg(
        sorted_messages.alias("messages"),
        count(when(col("role") == "assistant", col("call_id"))).alias("n_calls"),
    )
    return parts.select(
        "conversation.conv_id",
        "part",
        size("messages").alias("n_messages"),
        "n_calls",
        flatten("messages.errors").alias("errors"),
        concat(lit('{"messages":['), array_join("messages.json", ","), lit("]}")).alias(
            "json"
        ),
    )


def _link_and_number_messages(messages: DataFrame, scan: Scanner) -> DataFrame:
    calls = _get_first_calls(messages)
    # Null call ids never match. Salt them so that a long conversation does not skew the join.
    salt = when(col("call_id").isNull(), F.hash("place")).otherwise(0)
    links = _links(messages, calls).withColumn("salt", lit(0))
    linked_df = _hash_join(
        messages.dropDuplicates(_MESSAGE_KEY).withColumn("salt", salt),
        links,
        [*_CALL_KEY, "salt"],
    )
    checked_df = _hash_join(
        linked_df, _find_unmet_dependencies(messages, calls), _MESSAGE_KEY
    )

    is_call = col("kind") == "call"
    is_result = col("kind") == "result"
    place = col("place")
    is_first_call = is_call & (place == col("call_place"))
    is_linked_result = is_result & (place == col("result_place"))
    follows_call = coalesce(place > col("call_place"), lit(False))
    errors = concat(
        "errors",
        error_if(is_call & col("call_id").isNull(), "missing id"),
        error_if(is_call & ~is_first_call, "repeated id"),
        error_if(is_first_call & col("result_place").isNull(), "no result"),
        error_if(col("is_unmet"), "unmet dependency"),
        error_if(is_result & ~follows_call, "no earlier call"),
        error_if(is_result & follows_call & ~is_linked_result, "repeated result"),
    )
    anchor = when(is_linked_result, col("call_place")).otherwise(place).alias("anchor")
    anchored_df = checked_df.select(
        *_MESSAGE_KEY, anchor, "role", "call_id", errors.alias("errors"), "json"
    )
    return scan(anchored_df, ["anchor", "place"], number=row_number()).withColumn(
        "position", col("number") - 1
    )


def _build_messages(turns: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Split turns into messages, each with its ``conversation``, sort key (``place``) and message-level errors."""
    role = col("role")
    content = col("content")
    answered_id = col("answered_id")
    is_call = col("rank") > 0
    arguments = when(is_call, try_parse_json(coalesce("arguments", lit("{}"))))
    exploded_df = _explode_turns(turns).withColumn("parsed", arguments)
    content_json = _json_object(content=content, role=role, tool_call_id=answered_id)
    return exploded_df.select(
        "bucket",
        _conversation_struct().alias("conversation"),
        struct("turn", "tie", "rank").alias("place"),
        "role",
        when(is_call, "call")
        .when(role == "tool", "result")
        .otherwise("text")
        .alias("kind"),
        when(is_call, col("id")).otherwise(answered_id).alias("call_id"),
        "depends_on",
        when(is_call, _validate_call(tools)).otherwise(array()).alias("errors"),
        when(is_call, _json_object(role=role, tool_calls=array(_canonical_call())))
        .otherwise(content_json)
        .alias("json"),
    )


def _explode_turns(turns: DataFrame) -> DataFrame:
    """Explode each turn into a content row (``rank`` 0, omitted if the turn has only calls) and one row per call."""
    role = col("role")
    text = col("text")
    body = col("body")
    calls = col("calls")
    may_use_tools = role.isin("assistant", "tool") & text.rlike(r"^\s*\{")
    parsed_df = turns.withColumn(
        "body", when(may_use_tools, try_parse_json(text))
    ).withColumns(
        {
            "calls": when(
                role == "assistant",
                try_variant_get(body, "$.tool_calls", f"array<{_CALL_SCHEMA}>"),
            ),
            "answered_id": when(
                role == "tool", try_variant_get(body, "$.tool_call_id", "string")
            ),
            "tie": xxhash64(role, text, text.isNull()),
        }
    )
    is_structured = calls.isNotNull() | col("answered_id").isNotNull()
    content = when(
        is_structured, try_variant_get(body, "$.content", "string")
    ).otherwise(text)
    parsed_df = parsed_df.withColumns(
        {"content": content, "has_calls": coalesce(array_size(calls) > 0, lit(False))}
    )
    steps = concat(
        array(lit(None)), coalesce(_sort_calls_topologically(calls), array())
    )
    exploded_df = parsed_df.select("*", posexplode(steps).alias("rank", "step"))
    is_message = (col("rank") > 0) | ~col("has_calls") | col("content").isNotNull()
    return exploded_df.where(is_message).select("*", "step.call.*", "step.is_stuck")


def _conversation_struct() -> Column:
    return struct("conv_id")  # Wrapping the id in a struct makes equality null-safe.


def _json_object(**fields: Column) -> Column:
    """Build a JSON object with sorted keys, omitting null fields."""
    return to_json(
        struct(*(fields[name].alias(name) for name in sorted(fields))),
        {"ignoreNullFields": "true"},
    )


def _validate_call(tools: Mapping[str, Schema]) -> Column:
    schema_errors = coalesce(
        *(
            when(col("name") == tool, find_violations(col("parsed"), schema))
            for tool, schema in tools.items()
        ),
        array(lit("unknown tool")),
    )
    return concat(
        schema_errors,
        error_if(col("parsed").isNull(), "arguments are not JSON"),
        error_if(col("is_stuck"), "circular dependency"),
    )


def _canonical_call() -> Column:
    return struct(
        coalesce("parsed", col("arguments").cast("variant")).alias("arguments"),
        when(size("depends_on") > 0, array_sort(array_distinct("depends_on"))).alias(
            "depends_on"
        ),
        "id",
        "name",
    )


def _sort_calls_topologically(calls: Column) -> Column:
    """Sort a turn's calls with Kahn's algorithm, repeatedly emitting those with no pending dependencies.

    Calls emitted in the same round keep their input order. Calls that are in or depend on a cycle come last.
    """

    def make_state(done: Column, waiting: Column) -> Column:
        return struct(done.alias("done"), waiting.alias("waiting"))

    def emit_ready_calls(acc: Column, _: Column) -> Column:
        def is_blocked(call: Column) -> Column:
            return coalesce(
                arrays_overlap(call["depends_on"], acc["waiting"]["id"]), lit(False)
            )

        ready = F.filter(acc["waiting"], lambda call: ~is_blocked(call))
        return make_state(
            concat(acc["done"], ready), F.filter(acc["waiting"], is_blocked)
        )

    def flag_calls(call_array: Column, is_stuck: bool) -> Column:
        return F.transform(
            call_array,
            lambda call: struct(call.alias("call"), lit(is_stuck).alias("is_stuck")),
        )

    def finish(acc: Column) -> Column:
        return concat(flag_calls(acc["done"], False), flag_calls(acc["waiting"], True))

    return aggregate(
        calls, make_state(F.slice(calls, 1, 0), calls), emit_ready_calls, finish
    )


def _hash_join(df: DataFrame, lookup_df: DataFrame, key: Sequence[str]) -> DataFrame:
    return lookup_join(df, lookup_df.hint("shuffle_hash"), key)


def _get_first_calls(messages: DataFrame) -> DataFrame:
    calls_with_id = messages.where((col("kind") == "call") & col("call_id").isNotNull())
    return calls_with_id.groupBy(*_CALL_KEY).agg(F.min("place").alias("call_place"))


def _links(messages: DataFrame, calls: DataFrame) -> DataFrame:
    """Return ``call_place`` and ``result_place`` (null if there is no result) per ``conversation`` and ``call_id``."""
    messages_with_id = messages.where(col("call_id").isNotNull()).select(
        *_CALL_KEY, "kind", "place"
    )
    result_place = when(
        (col("kind") == "result") & (col("place") > col("call_place")), col("place")
    )
    return (
        _hash_join(messages_with_id, calls, _CALL_KEY)
        .groupBy(*_CALL_KEY, "call_place")
        .agg(F.min(result_place).alias("result_place"))
    )


def _find_unmet_dependencies(messages: DataFrame, calls: DataFrame) -> DataFrame:
    dependencies = messages.select(
        *_MESSAGE_KEY, explode("depends_on").alias("call_id")
    )
    in_later_turn = col("call_place").dropFields("rank") > col("place").dropFields(
        "rank"
    )
    unmet_df = _hash_join(dependencies, calls, _CALL_KEY).where(
        col("call_place").isNull() | in_later_turn
    )
    return unmet_df.select(*_MESSAGE_KEY, lit(True).alias("is_unmet")).distinct()
