"""Link tool calls of chats to their results, order them by need, check their arguments and write canonical JSON.

Calls and results meet in a hash join by conversation and call id. A call may
name another call whose result it ``needs``; its level is the number of calls
it waits for, one after the other, found by pointer doubling: each step links a
call to the one twice as far up, so chains of any length take few joins.
Sorting by level, turn and place is then a topological order. The output has
one row per call, so a huge conversation is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmflow.llm.tables import settled

_KIND = "schema_of_variant(e.value)"
_NUMBER = f"{_KIND} rlike '^(BIGINT|DECIMAL|DOUBLE)'"
#: SQL test of a JSON value, the variant ``e.value``, per declared type. A number without a fraction is an integer, also as 2.0. Other types accept anything.
TYPES = {
    "string": f"{_KIND} = 'STRING'",
    "integer": f"case when {_NUMBER} then {_KIND} rlike '^BIGINT|,0[)]$' or {_KIND} = 'DOUBLE' and try_cast(e.value as double) % 1 = 0 end",
    "number": _NUMBER,
    "boolean": f"{_KIND} = 'BOOLEAN'",
    "array": f"{_KIND} like 'ARRAY<%'",
    "object": f"{_KIND} like 'OBJECT<%'",
    "null": f"{_KIND} = 'VOID'",
}


def call_levels(calls: DataFrame) -> DataFrame:
    """``level`` of every distinct ``conv``, ``call`` (``needs``: a call of the same conversation, or null).

    A needed call that does not exist is ignored. Calls in a circle, or waiting
    for one, have a null level.
    """
    keys = ["conv", "call"]
    own = calls.where("call is not null").groupBy(keys).agg(F.min("needs").alias("needs"))
    known = own.select("conv", F.col("call").alias("needs"), F.lit(True).alias("known"))
    up = own.join(known, ["conv", "needs"], "left").select(*keys, F.when(F.col("known"), F.col("needs")).alias("up"))
    now = settled(up.withColumn("level", F.col("up").isNotNull().cast("long")), "call_levels")
    for _ in range(now.count().bit_length() + 1):
        if now.where("up is not null").isEmpty():
            break
        above = now.select("conv", F.col("call").alias("up"), F.col("up").alias("next"), F.col("level").alias("more"))
        now = settled(now.join(above, ["conv", "up"], "left").select(*keys, F.col("next").alias("up"), (F.col("level") + F.coalesce("more", F.lit(0))).alias("level")), "call_levels")
    return now.select(*keys, F.when(F.col("up").isNull(), F.col("level")).alias("level"))


def _problem(arguments: Column) -> Column:
    """What is wrong with ``arguments``, the map ``fields`` of variants, under the columns ``parameters`` and ``required``, or null."""
    tests = " ".join(f"when parameters[e.key] = '{kind}' then not coalesce({test}, false)" for kind, test in TYPES.items())
    wrong = F.expr(f"exists(map_entries(fields), e -> case {tests} else false end)")
    return (
        F.when(F.col("parameters").isNull(), "unknown tool")
        .when(arguments.isNull(), "not an object")
        .when(F.size(F.array_except("required", F.map_keys(arguments))) > 0, "missing argument")
        .when(F.size(F.array_except(F.map_keys(arguments), F.map_keys("parameters"))) > 0, "unknown argument")
        .when(wrong, "wrong type")
    )


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call with its result, level, problem and canonical JSON.

    ``calls``: ``conv``, ``turn``, ``call``, ``tool``, ``arguments`` (JSON
    object), ``needs``. ``results``: ``conv``, ``call``, ``turn``, ``content``;
    of several results the first by turn counts. ``tools``: ``tool``,
    ``parameters`` (map of name to JSON type), ``required`` (names). Tools are
    expected once each. Calls without a result, with a null id, or with broken
    arguments stay, with ``answered`` false or a ``problem``. An object that names
    a key twice is broken. The JSON keeps the types of all values and has sorted
    keys, also in nested objects, and no optional white space; a missing id, tool,
    result or arguments object is left out.
    """
    first = results.where("call is not null").groupBy("conv", "call").agg(F.min(F.struct("turn", "content")).alias("result"))
    linked = calls.select("conv", "turn", "call", "tool", "arguments", "needs").join(first, ["conv", "call"], "left")
    linked = linked.join(call_levels(calls), ["conv", "call"], "left").join(tools.select("tool", "parameters", "required"), "tool", "left")
    parsed = linked.withColumn("parsed", F.try_parse_json("arguments"))
    ready = parsed.withColumn("fields", F.expr("try_cast(parsed as map<string,variant>)"))
    whole = F.when(F.col("fields").isNotNull(), F.col("parsed"))
    line = F.to_json(F.struct(whole.alias("arguments"), F.col("call").alias("id"), F.col("tool").alias("name"), F.col("result.content").alias("result")))
    return ready.select("conv", "level", "turn", "call", "tool", F.col("result").isNotNull().alias("answered"), _problem(F.col("fields")).alias("problem"), line.alias("json"))
