"""Tool-call linking on a small invented chat."""

import json

import pytest

from posrent.llm.tool_calls import call_depths, link_tool_calls, require_known_keywords, schema_fault

SCHEMAS = {"add": {"type": "object", "required": ["x"], "properties": {"x": {"type": "integer"}}}}


def call(call_id, name="add", arguments='{"x": 1}', after=None):
    return json.dumps({"tool_calls": [{"id": call_id, "name": name, "arguments": arguments, "after": after}]})


def test_calls_are_linked_ordered_and_checked(spark):
    # An invented log: late and repeated results, a circle, and texts that are no calls.
    rows = [
        (1, 1, "assistant", call("b", arguments='{"x": 2, "a": "é"}', after="a")), (1, 2, "assistant", call("a")),
        (1, 3, "tool", '{"tool_call_id": "a", "content": "3"}'), (1, 4, "tool", '{"tool_call_id": "b", "content": "4"}'),
        (1, 5, "tool", '{"tool_call_id": "b", "content": "5"}'), (1, 6, "tool", '{"tool_call_id": "z", "content": "6"}'),
        (2, 1, "assistant", call("a", after="b")), (2, 2, "assistant", call("b", after="a")),
        (2, 3, "tool", '{"tool_call_id": "a", "content": "3"}'), (2, 4, "assistant", call("c", arguments='{"x": "1"}')),
        (2, 5, "tool", '{"tool_call_id": "c", "content": null}'), (2, 6, "assistant", call("d", name="other")),
        (2, 7, "tool", '{"tool_call_id": "d", "content": ""}'), (2, 8, "assistant", "plain talk"),
        (2, 9, "assistant", None), (None, 1, "assistant", call("a")), (1, 2, "assistant", call("a")),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    rows = link_tool_calls(messages, SCHEMAS).collect()
    plain = [r for r in rows if r.call_id is None]
    assert sorted((r.conv_id, r.turn, r.depth, r.problem, r.record) for r in plain) == [
        (2, 8, None, None, '{"content":"plain talk","role":"assistant"}'), (2, 9, None, None, '{"role":"assistant"}')]
    rows = [r for r in rows if r.call_id is not None]
    surplus = [(1, 2, "a", "no result"), (1, 5, "b", "repeated result")]
    found = {(r.conv_id, r.call_id): r for r in rows if (r.conv_id, r.turn, r.call_id, r.problem) not in surplus}
    assert len(rows) == len(found) + len(surplus)
    assert {k: r.problem for k, r in found.items()} == {
        (1, "a"): None, (1, "b"): None, (1, "z"): "no call", (2, "a"): "circular order", (2, "b"): "no result",
        (2, "c"): "arguments.x is no integer", (2, "d"): "unknown tool"}
    assert [found[1, c].depth for c in "ab"] == [0, 1]
    assert found[1, "b"].record == '{"after":"a","arguments":{"a":"é","x":2},"id":"b","name":"add","result":"4"}'
    assert link_tool_calls(messages.limit(0), SCHEMAS).count() == 0


def test_ids_that_start_again_each_turn_keep_every_call_and_result(spark):
    # An invented log: each turn names its calls c0 and c1 again, and one result comes twice.
    def turn(n):
        calls = [{"id": "c0", "name": "add", "arguments": f'{{"x": {n}}}'},
                 {"id": "c1", "name": "add", "arguments": f'{{"x": {n + 1}}}', "after": "c0"}]
        return [(1, n, "assistant", json.dumps({"tool_calls": calls}))] + [
            (1, n + k + 1, "tool", json.dumps({"tool_call_id": f"c{k}", "content": f"r{n + k}"})) for k in range(2)]

    rows = [(1, 0, "tool", '{"tool_call_id": "c0", "content": "early"}'), *turn(1), *turn(11), *turn(21),
            (1, 24, "tool", '{"tool_call_id": "c1", "content": "again"}'), (1, 30, "assistant", call("c0", after="c0"))]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = [(r.turn, r.call_id, r.depth, r.problem, json.loads(r.record).get("result"))
             for r in link_tool_calls(messages, SCHEMAS).collect()]
    want = [(n, f"c{k}", k, None, f"r{n + k}") for n in (1, 11, 21) for k in range(2)]
    assert sorted(found, key=lambda r: r[:2]) == [
        (0, "c0", None, "no call", "early"), *want, (24, "c1", None, "repeated result", "again"),
        (30, "c0", 1, "no result", None)]


def test_depth_of_a_long_chain(spark):
    rows = [(1, f"c{n}", f"c{n - 1}" if n else None) for n in range(100)]
    found = call_depths(spark.createDataFrame(rows, "conv_id long, call_id string, after string")).collect()
    assert {r.call_id: r.depth for r in found} == {f"c{n}": n for n in range(100)}


def test_odd_arguments_are_problems_not_failures(spark):
    # Invented arguments: half an emoji, numbers that JSON lacks, deep nesting, and broken text.
    given = ['{"x": "\\ud83d"}', '{"x": NaN}', '{"x": 1e999}', '{"x": ' + "[" * 100_000 + "]" * 100_000 + "}", "{", "null",
             '{"x": 1.0}', None]
    rows = [m for n, text in enumerate(given) for m in (
        (n, 1, "assistant", call("a", arguments=text)), (n, 2, "tool", '{"tool_call_id": "a", "content": "\\ud83d"}'))]
    rows += [(50, 0, "system", "rules"), (50, 1, "user", "hello"), (50, 2, None, None), (51, 1, "assistant", call(None))]
    found = link_tool_calls(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), SCHEMAS)
    problems = {(r.conv_id, r.turn): (r.problem, json.loads(r.record)) for r in found.collect()}
    assert [problems[n, 1][0] for n in range(len(given))] == [
        "arguments hold half a character", "arguments are no JSON", "arguments are no JSON",
        "arguments are nested too deeply", "arguments are no JSON", "arguments is no object", None,
        "arguments.x is missing"]
    assert problems[0, 1][1]["arguments"] == given[0]
    assert [problems[50, n][1] for n in range(3)] == [
        {"role": "system", "content": "rules"}, {"role": "user", "content": "hello"}, {"role": ""}]
    assert problems[51, 1][0] == "no result" and len(problems) == len(given) + 4


def test_schemas_with_unknown_keywords_are_refused():
    for schema in ({"oneOf": []}, {"properties": {"x": {"type": "text"}}}, {"items": {"$ref": "#"}}):
        with pytest.raises(ValueError):
            require_known_keywords(schema)
    schema = {"type": ["string", "null"], "pattern": "^a", "description": "begins with a"}
    require_known_keywords(schema)
    assert [schema_fault(v, schema) for v in (None, "ab", "b", 1)] == [
        None, None, "arguments does not match its pattern", "arguments is no string or null"]
    assert schema_fault(True, {"enum": [1]}) and schema_fault(2.5, {"type": "integer"}) and schema_fault(1, {"const": 2})


def test_schema_faults():
    schema = {"type": "object", "additionalProperties": False,
              "properties": {"n": {"type": "number", "maximum": 3}, "l": {"type": "array", "items": {"enum": [1, 2]}}}}
    assert schema_fault({"n": 3, "l": [1, 2]}, schema) is None
    assert schema_fault({"n": True}, schema) == "arguments.n is no number"
    assert schema_fault({"n": 4}, schema) == "arguments.n is out of range"
    assert schema_fault({"l": [1, 3]}, schema) == "arguments.l[1] is none of the allowed values"
    assert schema_fault({"m": 1}, schema) == "arguments.m is unknown"
