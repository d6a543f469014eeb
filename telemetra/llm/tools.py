"""Linking the tool calls of chats to their results, for training examples."""

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.sources.workspace import ensure_checkpoint_dir

_TYPES = {
    "object": dict, "array": list, "string": str, "boolean": bool, "null": type(None), "integer": int, "number": (int, float),
}


def canonical(value: object) -> str:
    """JSON with sorted keys and without spaces: equal values, equal text."""
    return json.dumps(value, ensure_ascii=False, sort_keys=True, separators=(",", ":"), allow_nan=False)


def problem(value: object, schema: dict, path: str = "$") -> str | None:
    """The first way in which a value breaks a JSON schema, or None. Known
    are type, enum, required, properties, additionalProperties, items,
    minimum, maximum, minLength and maxLength."""
    kinds = schema.get("type")
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(isinstance(value, _TYPES[kind]) and (kind == "boolean" or not isinstance(value, bool)) for kind in kinds):
        return f"{path}: not of type {' or '.join(kinds)}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{path}: not an allowed value"
    if isinstance(value, int | float) and not isinstance(value, bool):
        if value < schema.get("minimum", value) or value > schema.get("maximum", value):
            return f"{path}: out of range"
    if isinstance(value, str) and not schema.get("minLength", 0) <= len(value) <= schema.get("maxLength", len(value)):
        return f"{path}: wrong length"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", ()):
            if name not in value:
                return f"{path}.{name}: missing"
        for name in sorted(value):
            if name not in known and schema.get("additionalProperties", True) is False:
                return f"{path}.{name}: not known"
            if name in known and (found := problem(value[name], known[name], f"{path}.{name}")):
                return found
    if isinstance(value, list) and "items" in schema:
        return next((found for i, item in enumerate(value) if (found := problem(item, schema["items"], f"{path}[{i}]"))), None)
    return None


def _example(call: dict) -> tuple[str | None, str | None]:
    """What is wrong with a linked call, or its text."""
    try:
        arguments = json.loads(call["arguments"] or "")
        canonical(arguments)
    except (ValueError, RecursionError):
        return "arguments are not JSON", None
    if call["schema"] is None:
        return "unknown tool", None
    error = problem(arguments, json.loads(call["schema"]))
    if call["depth"] is None:
        error = error or "calls build on each other in a circle"
    if call["content"] is None:
        error = error or "no result"
    if error:
        return error, None
    return None, canonical({"id": call["call_id"], "name": call["tool"], "arguments": arguments, "result": call["content"]})


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kept = ["chat", "call_id", "depth", "turn", "tool"]
    for batch in batches:
        pairs = [_example(call) for call in batch.to_pylist()]
        columns = [pa.array([pair[i] for pair in pairs], pa.string()) for i in range(2)]
        yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), *columns], [*kept, "error", "message"])


def _depths(calls: DataFrame) -> DataFrame:
    """How many calls each call builds on, one after the other: ``depth``, or
    null for calls in a circle.

    Each round doubles the number of steps looked back, so a chain of any
    length ends after a logarithmic number of joins, and no task needs a whole
    chat. Once more steps are looked back than there are calls, only circles
    are left.
    """
    known = calls.select("chat", "call_id")
    back = known.select("chat", F.col("call_id").alias("after"), F.lit(True).alias("there"))
    steps = calls.join(back, ["chat", "after"], "left").select(
        "chat", "call_id", F.when(F.col("there"), F.col("after")).alias("to"), F.when(F.col("there"), 1).otherwise(0).cast("long").alias("depth")
    )
    steps = steps.checkpoint()
    for _ in range(steps.count().bit_length()):
        if not steps.where("to is not null").limit(1).count():
            break
        further = steps.select("chat", F.col("call_id").alias("to"), F.col("to").alias("next"), F.col("depth").alias("more"))
        steps = (
            steps.join(further, ["chat", "to"], "left")
            .select("chat", "call_id", F.col("next").alias("to"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"))
            .checkpoint()
        )
    return steps.select("chat", "call_id", F.when(F.col("to").isNull(), F.col("depth")).alias("depth"))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call with its result, in an order in which every call comes
    after the one it builds on.

    ``calls``: chat, call_id, turn, tool, arguments (JSON text) and after (the
    call_id in the same chat whose result it uses, or null). ``results``: chat,
    call_id, content. ``schemas``: tool, schema (a JSON schema as text).

    Returns chat, call_id, depth (the calls before it in its chain; order by
    chat, depth, turn), turn, tool, error (why the call cannot be used, or null)
    and message: the call and its result as canonical JSON, null where there
    is an error. Errors are arguments that are no JSON or break the schema,
    unknown tools, missing results, and calls that build on each other in a
    circle. A call that builds on an unknown one stands at depth 0.

    Rows with a null chat or call_id are no calls. Of several rows with one
    identifier the smallest by turn and arguments counts, and of several
    results the smallest text. Extra columns are ignored.
    """
    ensure_checkpoint_dir(calls.sparkSession)
    fields = ["turn", "tool", "arguments", "after"]
    calls = (
        calls.where("chat is not null and call_id is not null")
        .groupBy("chat", "call_id")
        .agg(F.min(F.struct("turn", "arguments", "tool", "after")).alias("call"))
        .select("chat", "call_id", *(F.col("call")[name].alias(name) for name in fields))
    )
    results = results.where("chat is not null and call_id is not null").groupBy("chat", "call_id").agg(F.min("content").alias("content"))
    schemas = schemas.where("tool is not null").groupBy("tool").agg(F.min("schema").alias("schema"))
    linked = calls.drop("after").join(_depths(calls), ["chat", "call_id"]).join(results, ["chat", "call_id"], "left").join(schemas, "tool", "left")
    linked = linked.select("chat", "call_id", "depth", "turn", "tool", "arguments", "content", "schema")
    schema = linked.drop("arguments", "content", "schema").schema.add("error", "string").add("message", "string")
    return linked.mapInArrow(_examples, schema)
