"""Tool calls in chat logs: linked to their results, ordered, checked and written as canonical JSON.

An assistant message with calls holds ``{"tool_calls": [{"id", "name",
"arguments", "after"}]}``; ``after`` is the id of the call that it builds on, if
any. A tool message holds ``{"tool_call_id", "content"}``. Ids count within
their conversation, and may come again in later turns: an id then stands for
the latest call that has it.
"""

from __future__ import annotations

import json
import re
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from posrent.llm.tables import STRING, map_texts, written

_CALLS = "tool_calls array<struct<id: string, name: string, arguments: string, after: string>>"
_RESULT = "tool_call_id string, content string"
_KEY = ["conv_id", "call_id"]

_KINDS = {"object": dict, "array": list, "string": str, "boolean": bool, "null": type(None)}
_CHECKED = {"type", "enum", "const", "minimum", "maximum", "minLength", "maxLength", "pattern", "required", "properties",
            "additionalProperties", "items"}
_DESCRIBING = {"$schema", "$id", "$comment", "title", "description", "default", "examples", "format"}


def require_known_keywords(schema: dict) -> None:
    """Refuse a schema with keywords that :func:`schema_fault` can't check."""
    if more := sorted(schema.keys() - _CHECKED - _DESCRIBING):
        raise ValueError(f"the schema keyword {more[0]} is not known")
    if not isinstance(schema.get("additionalProperties", True), bool):
        raise ValueError("additionalProperties must be true or false")
    for kind in _kinds(schema):
        if kind not in _KINDS and kind not in ("integer", "number"):
            raise ValueError(f"there is no type {kind}")
    for inside in [*schema.get("properties", {}).values(), *([schema["items"]] if "items" in schema else [])]:
        require_known_keywords(inside)


def _kinds(schema: dict) -> list[str]:
    kinds = schema.get("type", [])
    return [kinds] if isinstance(kinds, str) else kinds


def _is_kind(value: Any, kind: str) -> bool:
    if kind in _KINDS:
        return isinstance(value, _KINDS[kind])
    number = isinstance(value, (int, float)) and not isinstance(value, bool)
    return number and (kind == "number" or value == int(value))


def _same(a: Any, b: Any) -> bool:
    return a == b and isinstance(a, bool) == isinstance(b, bool)


def schema_fault(value: Any, schema: dict, where: str = "arguments") -> str | None:
    """The first way in which ``value`` breaks a JSON schema, or None.

    Knows type, enum, const, minimum, maximum, minLength, maxLength, pattern,
    required, properties, additionalProperties (true or false) and items.
    """
    kinds = _kinds(schema)
    if kinds and not any(_is_kind(value, kind) for kind in kinds):
        return f"{where} is no {' or '.join(kinds)}"
    allowed = [schema["const"]] if "const" in schema else schema.get("enum")
    if allowed is not None and not any(_same(value, one) for one in allowed):
        return f"{where} is none of the allowed values"
    if _is_kind(value, "number") and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        return f"{where} is out of range"
    if isinstance(value, str):
        if not schema.get("minLength", 0) <= len(value) <= schema.get("maxLength", len(value)):
            return f"{where} is too short or too long"
        if "pattern" in schema and not re.search(schema["pattern"], value):
            return f"{where} does not match its pattern"
    inside: list[tuple[Any, dict, str]] = []
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", []):
            if name not in value:
                return f"{where}.{name} is missing"
        if schema.get("additionalProperties", True) is False and (more := sorted(value.keys() - known.keys())):
            return f"{where}.{more[0]} is unknown"
        inside = [(value[name], known[name], f"{where}.{name}") for name in sorted(value.keys() & known.keys())]
    elif isinstance(value, list) and "items" in schema:
        inside = [(item, schema["items"], f"{where}[{n}]") for n, item in enumerate(value)]
    return next((fault for item in inside if (fault := schema_fault(*item))), None)


def parsed_arguments(text: str | None) -> tuple[Any, str | None]:
    """A call's arguments, or their text as it stands and what is wrong with it."""
    try:
        value = json.loads(text or "{}")
        canonical_json(value).encode()
        return value, None
    except UnicodeEncodeError:
        return text, "arguments hold half a character"
    except ValueError:
        return text, "arguments are no JSON"
    except RecursionError:
        return text, "arguments are nested too deeply"


def canonical_json(value: Any) -> str:
    """JSON with sorted keys, no spaces, and characters as they are. Numbers that JSON lacks are a ValueError."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def call_depths(calls: DataFrame) -> DataFrame:
    """``calls(conv_id, call_id, after)`` with ``depth``: how many calls a call builds on, one behind the other.

    Calls sorted by depth are in topological order. Each round doubles the
    distance looked back, so a chain of n calls takes log n rounds. Calls in a
    circle, or built on one, have no depth. A call after an unknown one is as
    the first of its chain. Ids must be unique in their conversation.
    """
    known = calls.select("conv_id", F.col("call_id").alias("after"), F.lit(True).alias("known"))
    steps = written(calls.join(known, ["conv_id", "after"], "left").select(
        *_KEY, F.when(F.col("known"), F.col("after")).alias("back"),
        F.when(F.col("known"), 1).otherwise(0).cast("long").alias("depth")), "depths")
    reach, left = 1, steps.where("back is not null").count()
    longest = steps.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    while left and reach <= longest:
        before = steps.select("conv_id", F.col("call_id").alias("back"), F.col("back").alias("further"),
                              F.col("depth").alias("more"))
        steps = written(steps.join(before, ["conv_id", "back"], "left").select(
            *_KEY, F.col("further").alias("back"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")),
            "depths")
        reach, left = 2 * reach, steps.where("back is not null").count()
    return steps.select(*_KEY, F.when(F.col("back").isNull(), F.col("depth")).alias("depth"))


def _built_on(calls: DataFrame) -> DataFrame:
    """``calls(conv_id, call_id, turn, place, after, nth)`` with ids told apart by ``nth``, for :func:`call_depths`.

    ``after`` is the latest call of that id before the calling one, or else the first one.
    """
    asked = calls.where("after is not null").select(
        "conv_id", F.col("after").alias("id"), "turn", "place", F.lit(0).alias("is_call"),
        F.struct("call_id", "nth").alias("caller"))
    known = calls.select("conv_id", F.col("call_id").alias("id"), "turn", "place", F.lit(1).alias("is_call"),
                         F.lit(None).cast(asked.schema["caller"].dataType).alias("caller"))
    same_id = Window.partitionBy("conv_id", "id")
    so_far = same_id.orderBy("turn", "place", "is_call").rowsBetween(Window.unboundedPreceding, 0)
    found = asked.union(known).select("*", F.sum("is_call").over(so_far).alias("before"),
                                      F.sum("is_call").over(same_id).alias("calls")).where("is_call = 0")
    target = F.struct(F.col("id").alias("call_id"), F.greatest("before", F.lit(1).cast("long")).alias("nth"))
    linked = found.select("conv_id", F.col("caller").alias("call_id"), F.when(F.col("calls") > 0, target).alias("after"))
    first = calls.where("after is null").select("conv_id", F.struct("call_id", "nth").alias("call_id"),
                                                F.lit(None).cast(linked.schema["after"].dataType).alias("after"))
    return linked.union(first)


def link_tool_calls(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per tool call of ``messages(conv_id, turn, role, text)``, surplus result and other message.

    Returns ``conv_id``; ``depth`` and ``turn``, which sort a conversation's
    calls so that each follows what it builds on; ``call_id``; ``name``;
    ``problem``, the first found of: no call, repeated result, no result,
    circular order, unknown tool, or a fault in the arguments, as they are no JSON
    or break the tool's JSON schema in ``schemas`` (null if all is well); and
    ``record``, the call with its result as canonical JSON. Faulty JSON stands in
    the record as text.

    Calls and results meet in a hash join by conversation, id and the number of
    the id's use: a result belongs to the latest call of its id up to its turn, and
    further results of that call are repeated. A call without an id has no result.
    Messages that hold no such JSON, or no text, are records of their role and
    content, without a depth. Rows with a null ``conv_id`` are left out.
    """
    for schema in schemas.values():
        require_known_keywords(schema)
    rows = messages.where("conv_id is not null").select("conv_id", "turn", "role", "text")
    rows = rows.withColumn("calls", F.when(F.col("role") == "assistant", F.from_json("text", _CALLS)["tool_calls"])) \
        .withColumn("result", F.when(F.col("role") == "tool", F.from_json("text", _RESULT)))
    holds_calls, is_result = F.coalesce(F.size("calls") > 0, F.lit(False)), F.col("result.tool_call_id").isNotNull()
    calls = rows.where(holds_calls).select("conv_id", "turn", F.posexplode("calls").alias("place", "call")).select(
        "conv_id", F.col("call.id").alias("call_id"), "turn", F.lit(1).alias("is_call"), "place", "call.name",
        "call.arguments", "call.after", F.lit(None).cast("string").alias("content"))
    results = rows.where(is_result).select(
        "conv_id", F.col("result.tool_call_id").alias("call_id"), "turn", F.lit(0).alias("is_call"),
        F.lit(0).alias("place"), *[F.lit(None).cast("string").alias(c) for c in ("name", "arguments", "after")],
        "result.content")

    # In the order of an id's calls and results, a call's own result comes right behind it. Both take the call's number.
    in_order = Window.partitionBy(*_KEY).orderBy(
        "turn", F.desc("is_call"), "place", "name", "arguments", "after", "content")
    events = written(calls.union(results).select(
        "*", F.sum("is_call").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("nth"),
        F.coalesce(F.lag("is_call").over(in_order), F.lit(0)).alias("behind_call")), "calls")
    answers = events.where("is_call = 0 and behind_call = 1").select(
        *_KEY, "nth", F.lit(1).alias("is_call"), F.lit(True).alias("answered"), F.col("content").alias("answer"))
    surplus_or_call = events.where("is_call = 1 or behind_call = 0")
    depths = call_depths(_built_on(events.where("is_call = 1"))).select(
        "conv_id", "call_id.*", F.lit(1).alias("is_call"), "depth")

    linked = (surplus_or_call.join(answers.hint("shuffle_hash"), [*_KEY, "nth", "is_call"], "left")
              .join(depths, [*_KEY, "nth", "is_call"], "left"))
    called = F.col("is_call") == 1
    problem = (F.when(F.col("nth") == 0, "no call").when(~called, "repeated result")
               .when(~F.coalesce("answered", F.lit(False)), "no result").when(F.col("depth").isNull(), "circular order"))
    result = F.when(~called, F.col("content")).when(F.col("answered"), F.col("answer"))
    linked = linked.select(
        "conv_id", "depth", "turn", "call_id", "name", problem.alias("found"), F.to_json(F.struct(
            F.col("call_id").alias("id"), "name", "arguments", "after", result.alias("result"),
            problem.alias("problem"))).alias("link"))

    none = F.lit(None).cast("string")
    others = rows.where(~holds_calls & ~is_result).select(
        "conv_id", F.lit(None).cast("long").alias("depth"), "turn", none.alias("call_id"), none.alias("name"),
        none.alias("found"), F.to_json(F.struct(F.coalesce("role", F.lit("")).alias("role"), F.col("text").alias("content")))
        .alias("link"))

    def start():
        def check(text: bytes) -> tuple[str | None, str]:
            link = json.loads(text)
            problem = link.pop("problem", None)
            if "role" in link:
                return problem, canonical_json(link)
            link["arguments"], fault = parsed_arguments(link.get("arguments"))
            if problem not in ("no call", "repeated result"):
                schema = schemas.get(link.get("name"))
                problem = problem or ("unknown tool" if schema is None else fault
                                      or schema_fault(link["arguments"], schema))
            return problem, canonical_json(link)

        return lambda texts: list(map(list, zip(*map(check, texts), strict=True)))

    return map_texts(linked.union(others), ["conv_id", "depth", "turn", "call_id", "name"],
                     {"problem": STRING, "record": STRING}, start, "link")
