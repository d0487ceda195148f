"""Link tool calls to their results and serialize conversations as canonical JSON.

An `assistant` turn contains calls as `<tool_call>{"id", "name", "arguments"}</tool_call>`, and a `tool` turn contains
results as `<tool_response>{"id", "content"}</tool_response>`. A call depends on the ids in its optional `depends_on`
list and on any id referenced as `{"$ref": id}` anywhere in its arguments.

A normal-sized conversation is shuffled once to a single task, which joins calls and results in a hash table. An
oversized conversation is never collected into one task: the same joins and rankings run distributed, with hot keys
split to handle skew. Both paths produce the same rows.
"""

from collections import defaultdict, deque
from collections.abc import Callable, Iterator
from itertools import chain
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_position,
    array_size,
    arrow_udf,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    inline,
    isnull,
    lit,
    make_valid_utf8,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from flatledger.llm.columns import sanitized_text
from flatledger.llm.json_values import canonical, check_schema, parse, iter_violations
from flatledger.operators.skew import join_lookup, add_group_row_number
from flatledger.scratch import materialize, materialize_with_stats

# A closing tag inside a JSON string does not end a block. A block that does not look like JSON ends at the first
# closing tag, and an unclosed block runs to the end of its turn.
_JSON_TEXT = r'(?:[^"<]++|"(?:[^"\\\n]++|\\.)*+"(?=\s*+[,:\]}]))*+'
CALL_BLOCK = rf"(?s)<tool_call>({_JSON_TEXT}|.*?)(?:</tool_call>|\z)"
RESULT_BLOCK = rf"(?s)<tool_response>({_JSON_TEXT}|.*?)(?:</tool_response>|\z)"
ROLES = ["system", "user", "assistant", "tool"]

# The size limit for collecting a conversation into one task, and the per-turn overhead added to its text size.
MAX_COLLECTED_BYTES = 1024 * 1024
TURN_BYTES = 128
MESSAGES_PER_PART = 1000

_CALLS_SCHEMA = (
    "array<struct<slot int, wave int, call_id string, tool string, body string, needs array<string>, "
    "problems array<string>>>"
)
_RESULTS_SCHEMA = (
    "array<struct<slot int, call_id string, body string, problems array<string>>>"
)
_SORT_COLUMNS = ["place", "wave", "kind", "slot"]


def link_tool_calls(
    turns: DataFrame,
    schemas: dict[str, dict],
    gathered_bytes: int = MAX_COLLECTED_BYTES,
) -> DataFrame:
    """Return the messages of `turns` (conv_id, turn, role, text) in causal order.

    `schemas` maps each tool name to the schema of its arguments.

    The output has one row per message: `conv_id`, 1-based `position`, `turn`, `kind` (text, call or result), `call_id`,
    `tool`, `problems` and canonical `json`. A turn's text comes first. Its calls follow in topological levels (waves),
    so each call comes after its dependencies, and each wave is followed by its results, wherever they were logged. If
    an id is reused within a conversation, its n-th call is matched with its n-th result.

    Invalid messages are kept and flagged in `problems`: malformed_call, malformed_result, unknown_tool,
    invalid_arguments (with path and keyword), dependency_cycle, unresolved_dependency (no such call in this or an
    earlier turn), unanswered_call and orphan_result.

    Identical rows are deduplicated. Rows with the same turn number are sorted in `ROLES` order, then by row hash, and
    null turn numbers sort last. Rows with a null conv_id form one conversation. A null text is treated as empty, a
    null role stays null, and other columns are ignored.
    """
    collected, oversized_messages = _link(turns, schemas, gathered_bytes)
    messages = collected.select("conv_id", inline("messages"))
    return (
        messages
        if oversized_messages is None
        else messages.unionByName(oversized_messages)
    )


def serialize_conversations(
    messages: DataFrame, messages_per_part: int = MESSAGES_PER_PART
) -> DataFrame:
    """Serialize each conversation as a canonical `json` document, splitting long ones into `part`s numbered from 1.

    Also returns `n_messages`, `n_calls`, `n_answered`, and the distinct types of `problems` in each part.
    """
    part = expr(f"(position - 1) div {messages_per_part} + 1").alias("part")
    sorted_messages = sort_array(
        collect_list(struct("position", "kind", "problems", "json"))
    )
    return _serialize_parts(
        messages.groupBy("conv_id", part).agg(sorted_messages.alias("messages"))
    )


def format_conversations(
    turns: DataFrame,
    schemas: dict[str, dict],
    messages_per_part: int = MESSAGES_PER_PART,
    gathered_bytes: int = MAX_COLLECTED_BYTES,
) -> DataFrame:
    """Apply `link_tool_calls` and then `serialize_conversations`, avoiding the shuffle between them."""
    collected, oversized_messages = _link(turns, schemas, gathered_bytes)
    part_numbers = sequence(
        lit(1).cast("bigint"), ceil(size("messages") / messages_per_part)
    )
    part_messages = F.slice(
        "messages",
        ((col("part") - 1) * messages_per_part + 1).cast("int"),
        messages_per_part,
    )
    parts = _serialize_parts(
        collected.withColumn("part", explode(part_numbers)).withColumn(
            "messages", part_messages
        )
    )
    return (
        parts
        if oversized_messages is None
        else parts.unionByName(
            serialize_conversations(oversized_messages, messages_per_part)
        )
    )


def link_conversation(turns: list[dict], schemas: dict[str, dict]) -> list[dict]:
    """Return the messages of one conversation, given its deduplicated turns (turn, role, body, blocks) in order."""
    texts = []
    calls = []
    results = []
    pending_calls = defaultdict(deque)
    for turn_index, turn in enumerate(turns):
        defaults = {
            "place": turn_index,
            "turn": turn["turn"],
            "role": turn["role"],
            "wave": 0,
            "call_id": None,
            "tool": None,
        }
        if turn["body"] is not None:
            texts.append(
                {
                    **defaults,
                    "kind": "text",
                    "wave": -1,
                    "slot": 0,
                    "body": turn["body"],
                    "problems": [],
                }
            )
        if turn["role"] == "tool":
            results += [
                {**defaults, **result, "kind": "result"}
                for result in parse_results(turn["blocks"])
            ]
        elif turn["role"] == "assistant":
            calls += [
                {**defaults, **call, "kind": "call"}
                for call in parse_calls(turn["blocks"], schemas)
            ]

    for call in calls:
        if any(dep_id not in pending_calls for dep_id in call["needs"]):
            call["problems"].append("unresolved_dependency")
        pending_calls[call["call_id"]].append(call)
    for result in results:
        if result["call_id"] is not None and pending_calls[result["call_id"]]:
            call = pending_calls[result["call_id"]].popleft()
            result.update(
                {key: call[key] for key in ("place", "turn", "wave", "slot", "tool")}
            )
        else:
            result["problems"].append("orphan_result")
    for call in chain.from_iterable(pending_calls.values()):
        call["problems"].append("unanswered_call")

    messages = sorted([*texts, *calls, *results], key=itemgetter(*_SORT_COLUMNS))
    for position, message in enumerate(messages, start=1):
        message.update(position=position, json=_serialize_message(message))
    return messages


def parse_calls(blocks: list[str], schemas: dict[str, dict]) -> list[dict]:
    """Parse and validate one turn's calls, and assign each a topological level (`wave`) using Kahn's algorithm.

    `needs` retains only the dependency ids that are not defined in this turn.
    """
    calls = [
        _parse_call(block, schemas) | {"slot": slot}
        for slot, block in enumerate(blocks)
    ]
    slot_by_id = {call["call_id"]: call["slot"] for call in reversed(calls)}
    in_degree, dependents = {}, defaultdict(list)
    for slot, call in enumerate(calls):
        dep_slots = [
            slot_by_id[dep_id] for dep_id in call["needs"] if dep_id in slot_by_id
        ]
        call["needs"] = [dep_id for dep_id in call["needs"] if dep_id not in slot_by_id]
        in_degree[slot] = len(dep_slots)
        for dep_slot in dep_slots:
            dependents[dep_slot].append(slot)

    wave = 0
    ready = [slot for slot, degree in in_degree.items() if not degree]
    while ready:
        current_wave, ready = ready, []
        for slot in current_wave:
            calls[slot]["wave"] = wave
            for dependent in dependents[slot]:
                in_degree[dependent] -= 1
                if not in_degree[dependent]:
                    ready.append(dependent)
        wave += 1
    for call in calls:
        if "wave" not in call:
            call.update(wave=wave, problems=[*call["problems"], "dependency_cycle"])
    return calls


def parse_results(blocks: list[str]) -> list[dict]:
    results = []
    for slot, block in enumerate(blocks):
        if result := _parse_object_with_id(block):
            record = {
                "call_id": result["id"],
                "body": canonical(result.get("content")),
                "problems": [],
            }
        else:
            record = {"body": canonical(block), "problems": ["malformed_result"]}
        results.append(record | {"slot": slot})
    return results


def _link(
    turns: DataFrame, schemas: dict[str, dict], gathered_bytes: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return normal-sized conversations with a `messages` array, and the message rows of oversized ones (or None)."""
    for schema in schemas.values():
        check_schema(schema)
    role, text = col("role"), col("text")
    df = turns.select(
        "conv_id",
        "turn",
        make_valid_utf8(role).alias("role"),
        sanitized_text().alias("text"),
    )
    sort_keys = [
        isnull("turn"),
        col("turn"),
        array_position(lit(ROLES), role),
        xxhash64(role, text),
    ]
    # Wrap conv_id in a struct to make the join key null-safe.
    df = df.select(
        struct("conv_id").alias("chat"), struct(*sort_keys).alias("place"), role, text
    )

    sizes = df.groupBy("chat").agg(
        F.sum(octet_length(text).cast("bigint") + TURN_BYTES).alias("weight")
    )
    oversized_keys = materialize_with_stats(
        sizes.where(col("weight") > gathered_bytes).select("chat")
    )
    if not oversized_keys.n_rows:
        return _link_within_tasks(_extract_blocks(df), schemas), None
    normal_turns, oversized_turns = (
        _extract_blocks(join_lookup(df, oversized_keys, ["chat"], ["place"], how))
        for how in ("anti", "semi")
    )
    return _link_within_tasks(normal_turns, schemas), _link_across_tasks(
        oversized_turns, schemas
    )


def _extract_blocks(turns: DataFrame) -> DataFrame:
    """Split each turn into its `blocks` and the remaining text, `body`, which is null if the turn has only blocks."""
    role, text = col("role"), col("text")

    def apply_role_pattern(func: Callable[[str], Column]) -> Column:
        return when(role == "assistant", func(CALL_BLOCK)).when(
            role == "tool", func(RESULT_BLOCK)
        )

    with_blocks = turns.withColumn(
        "blocks",
        apply_role_pattern(lambda pattern: regexp_extract_all(text, lit(pattern), 1)),
    )
    remaining_text = btrim(
        apply_role_pattern(lambda pattern: regexp_replace(text, pattern, "")),
        lit(" \t\r\n"),
    )
    body = when(array_size("blocks") > 0, nullif(col("rest"), lit(""))).otherwise(text)
    return with_blocks.withColumn("rest", remaining_text).select(
        "chat", "place", role, body.alias("body"), "blocks"
    )


def _link_within_tasks(turns: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    [(_, turn_type)] = turns.select("place.turn").dtypes
    fields = f"position bigint, turn {turn_type}, kind string, call_id string, tool string, problems array<string>"
    link_udf = _make_row_udf(
        lambda conversation: link_conversation(conversation, schemas),
        f"array<struct<{fields}, json string>>",
    )
    turn = struct("place.turn", "role", "body", "blocks").alias("content")
    collected = turns.groupBy("chat").agg(
        sort_array(collect_set(struct("place", turn))).alias("turns")
    )
    return collected.select(
        "chat.conv_id", link_udf(col("turns.content")).alias("messages")
    )


def _link_across_tasks(turns: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    parse_calls_udf = _make_row_udf(
        lambda blocks: parse_calls(blocks, schemas), _CALLS_SCHEMA
    )
    calls = _check_dependencies(
        materialize(_blocks(turns, "assistant", parse_calls_udf))
    )
    results = _blocks(turns, "tool", _make_row_udf(parse_results, _RESULTS_SCHEMA))
    text_turns = turns.drop("blocks").dropna(subset="body").distinct()
    texts = text_turns.withColumns(
        {
            "kind": lit("text"),
            "wave": lit(-1),
            "problems": array().cast("array<string>"),
        }
    )
    messages = texts.unionByName(
        _join_calls_and_results(calls, results), allowMissingColumns=True
    )

    message_json = _make_row_udf(_serialize_message, "string")(
        struct("kind", "role", "call_id", "tool", "body")
    )
    return add_group_row_number(messages, ["chat"], _SORT_COLUMNS, "position").select(
        "chat.conv_id",
        "position",
        "place.turn",
        "kind",
        "call_id",
        "tool",
        "problems",
        message_json.alias("json"),
    )


def _serialize_parts(parts: DataFrame) -> DataFrame:
    calls = F.filter("messages", lambda message: message["kind"] == "call")
    answered_calls = F.filter(
        calls, lambda call: ~array_contains(call["problems"], "unanswered_call")
    )
    problem_types = transform(
        flatten("messages.problems"), lambda problem: substring_index(problem, " ", 1)
    )
    arrays_to_count = {
        "n_messages": col("messages"),
        "n_calls": calls,
        "n_answered": answered_calls,
    }
    return parts.select(
        "conv_id",
        "part",
        *(
            size(messages).cast("bigint").alias(name)
            for name, messages in arrays_to_count.items()
        ),
        sort_array(array_distinct(problem_types)).alias("problems"),
        concat(lit('{"messages":['), array_join("messages.json", ","), lit("]}")).alias(
            "json"
        ),
    )


def _blocks(
    turns: DataFrame, role: str, parse_udf: Callable[[Column], Column]
) -> DataFrame:
    """Return one row per parsed block of `role`. `use` numbers the occurrences of each id within a conversation."""
    role_turns = turns.where((col("role") == role) & (array_size("blocks") > 0)).select(
        "chat", "place", "blocks"
    )
    parsed = role_turns.distinct().select(
        "chat", "place", inline(parse_udf(col("blocks")))
    )
    return add_group_row_number(parsed, ["chat", "call_id"], ["place", "slot"], "use")


def _check_dependencies(calls: DataFrame) -> DataFrame:
    """Flag calls that depend on an id not defined in any earlier turn."""
    first_uses = calls.where("use = 1").select(
        "chat", col("call_id").alias("needed"), col("place").alias("made")
    )
    dependencies = calls.select(
        "chat", "place", "slot", explode("needs").alias("needed")
    )
    joined = join_lookup(
        dependencies, first_uses, ["chat", "needed"], ["place", "slot"], "left"
    )
    unresolved = (
        joined.where("made is null or made > place")
        .select("chat", "place", "slot")
        .distinct()
    )
    flagged = join_lookup(
        calls,
        unresolved.withColumn("unmet", lit(True)),
        ["chat", "place", "slot"],
        ["slot"],
        "left",
    )
    return flagged.withColumn(
        "problems",
        _append_problem_if(col("problems"), col("unmet"), "unresolved_dependency"),
    )


def _join_calls_and_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Hash-join calls and results, giving each result its call's sort position. Joining on `use` avoids hot keys."""
    join_keys = ["chat", "call_id", "use"]
    keyed_calls = calls.select(
        *join_keys,
        struct("place", "wave", "slot", "tool", "body", "problems").alias("call"),
    )
    keyed_results = results.select(
        *join_keys, struct("place", "slot", "body", "problems").alias("result")
    )
    call, result = col("call"), col("result")

    def build_message(
        kind: str, role: str, source: Column, counterpart: Column, problem: str
    ) -> Column:
        problems = _append_problem_if(source["problems"], counterpart.isNull(), problem)
        fields = {
            "kind": lit(kind),
            "role": lit(role),
            "body": source["body"],
            "problems": problems,
        }
        return when(
            source.isNotNull(),
            struct(*(value.alias(name) for name, value in fields.items())),
        )

    message_pair = array(
        build_message("call", "assistant", call, result, "unanswered_call"),
        build_message("result", "tool", result, call, "orphan_result"),
    )
    return (
        keyed_calls.hint("shuffle_hash")
        .join(keyed_results, join_keys, "full")
        .select(
            "chat",
            "call_id",
            call["tool"].alias("tool"),
            coalesce(call["place"], result["place"]).alias("place"),
            coalesce(call["wave"], lit(0)).alias("wave"),
            coalesce(call["slot"], result["slot"]).alias("slot"),
            inline(array_compact(message_pair)),
        )
    )


def _append_problem_if(problems: Column, condition: Column, problem: str) -> Column:
    return when(condition, array_append(problems, problem)).otherwise(problems)


def _make_row_udf(
    func: Callable[[Any], Any], return_type: str
) -> Callable[[Column], Column]:
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(values: pa.Array) -> pa.Array:
        return pa.array([func(value) for value in values.to_pylist()], arrow_type)

    return arrow_udf(apply, return_type)


def _parse_object_with_id(block: str) -> dict | None:
    """Parse a block as a JSON object with an id, or return None. Integer ids are converted to strings."""
    try:
        value = parse(block)
    except ValueError:
        return None
    has_valid_id = isinstance(value, dict) and type(value.get("id")) in (str, int)
    return value | {"id": str(value["id"])} if has_valid_id else None


def _parse_call(block: str, schemas: dict[str, dict]) -> dict:
    call = _parse_object_with_id(block)
    if (
        not call
        or not isinstance(call.get("name"), str)
        or not isinstance(call.get("depends_on", []), list)
    ):
        return {
            "call_id": None,
            "body": canonical(block),
            "needs": [],
            "problems": ["malformed_call"],
        }
    arguments = _decode_arguments(call.get("arguments", {}))
    if call["name"] in schemas:
        problems = [
            f"invalid_arguments {violation}"
            for violation in iter_violations(arguments, schemas[call["name"]])
        ]
    else:
        problems = ["unknown_tool"]
    dependencies = sorted(
        {*map(str, call.get("depends_on", [])), *_iter_references(arguments)}
    )
    body = canonical(arguments)
    return {
        "call_id": call["id"],
        "tool": call["name"],
        "body": body,
        "needs": dependencies,
        "problems": problems,
    }


def _decode_arguments(arguments: Any) -> Any:
    """Decode arguments stored as a JSON-encoded string, as in some logs. Other values are returned unchanged."""
    try:
        return parse(arguments) if isinstance(arguments, str) else arguments
    except ValueError:
        return arguments


def _iter_references(arguments: Any) -> Iterator[str]:
    stack = [arguments]
    while stack:
        value = stack.pop()
        if isinstance(value, dict) and "$ref" in value:
            yield str(value["$ref"])
        elif isinstance(value, (dict, list)):
            stack += value.values() if isinstance(value, dict) else value


def _serialize_message(message: dict) -> str:
    """Serialize a message as canonical JSON.

    Call and result bodies are already canonical, so they are inserted into templates whose keys are in sorted order.
    """
    if message["kind"] == "text":
        return canonical({"content": message["body"], "role": message["role"]})
    body = message["body"]
    call_id = canonical(message["call_id"])
    tool = canonical(message["tool"])
    if message["kind"] == "call":
        return f'{{"role":"assistant","tool_call":{{"arguments":{body},"id":{call_id},"name":{tool}}}}}'
    return f'{{"content":{body},"name":{tool},"role":"tool","tool_call_id":{call_id}}}'
