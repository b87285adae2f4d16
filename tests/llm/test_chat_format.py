"""Tool calls, results and schemas made up for the test."""

from __future__ import annotations

import json

import pytest

from firmflow.llm.chat_format import link_tool_calls

CALLS = "conv long, turn long, call string, tool string, arguments string, needs string"


def test_links_orders_and_checks(spark):
    calls = [(1, t, f"c{t}", "find", json.dumps({"top": t, "query": "é \"x\""}), f"c{t - 1}" if t else None) for t in range(40)]
    calls += [
        (2, 0, "a", "find", '{"query": "x"}', "b"),
        (2, 1, "b", "find", '{"query": "x", "top": "many"}', "a"),
        (2, 2, "c", "find", '{"top": 1}', "gone"),
        (2, 3, "d", "find", '{"query": "x", "other": 1}', None),
        (2, 4, "e", "nothing", "{}", "a"),
        (2, 5, None, "find", "not json", None),
        (None, 6, "f", None, None, None),
    ]
    results = [(1, f"c{t}", t + 1, f"r{t}") for t in range(0, 40, 2)] + [(1, "c0", 9, "late"), (2, None, 1, "x")]
    tools = spark.createDataFrame([("find", {"query": "string", "top": "integer"}, ["query"])], "tool string, parameters map<string,string>, required array<string>")
    out = link_tool_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, "conv long, call string, turn long, content string"), tools)
    got = {(r.conv, r.turn): r for r in out.collect()}
    assert len(got) == len(calls)
    assert all(got[1, t].level == t and got[1, t].answered == (t % 2 == 0) and got[1, t].problem is None for t in range(40))
    assert got[1, 0].json == '{"arguments":{"query":"é \\"x\\"","top":0},"id":"c0","name":"find","result":"r0"}'
    assert [got[2, t].level for t in range(6)] == [None, None, 0, 0, None, None]
    assert [got[2, t].problem for t in range(6)] == [None, "wrong type", "missing argument", "unknown argument", "unknown tool", "not an object"]
    assert got[None, 6].problem == "unknown tool" and not got[None, 6].answered
    empty = spark.createDataFrame([], CALLS)
    assert link_tool_calls(empty, spark.createDataFrame([], "conv long, call string, turn long, content string"), tools).count() == 0


@pytest.mark.parametrize(
    ("kind", "good", "bad"),
    [
        ("string", ['"3"', '""'], ["3", "null", "true", '["a"]']),
        ("integer", ["3", "-12345678901234567890", "2.0", "1e2"], ['"3"', "2.5", "1.5e0", "true", "null"]),
        ("number", ["3", "2.5", "1e-7"], ['"2.5"', "false", "[1]"]),
        ("boolean", ["true", "false"], ['"true"', "0"]),
        ("array", ["[]", '[1, "a", null]'], ["{}", '"[]"']),
        ("object", ["{}", '{"a": [1]}'], ["[]", '"{}"', "null"]),
    ],
)
def test_values_keep_and_show_their_type(spark, kind, good, bad):
    calls = [(1, t, f"c{t}", "find", f'{{"x": {value}}}', None) for t, value in enumerate(good + bad)]
    tools = spark.createDataFrame([("find", {"x": kind}, ["x"])], "tool string, parameters map<string,string>, required array<string>")
    out = link_tool_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame([], "conv long, call string, turn long, content string"), tools)
    got = {r.turn: r for r in out.collect()}
    assert [got[t].problem for t in range(len(calls))] == [None] * len(good) + ["wrong type"] * len(bad)
    for t, value in enumerate(good + bad):
        assert json.loads(got[t].json)["arguments"] == {"x": json.loads(value)}


def test_nested_keys_are_sorted(spark):
    calls = spark.createDataFrame([(1, 0, "c", "find", '{"b": {"z": 1, "y": [true, "1"]}, "a": null}', None)], CALLS)
    tools = spark.createDataFrame([], "tool string, parameters map<string,string>, required array<string>")
    (row,) = link_tool_calls(calls, spark.createDataFrame([], "conv long, call string, turn long, content string"), tools).collect()
    assert row.json == '{"arguments":{"a":null,"b":{"y":[true,"1"],"z":1}},"id":"c","name":"find"}'
