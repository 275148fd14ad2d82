"""Tool calls of chats, linked to their results and written as canonical JSON.

Calls and results meet by conversation and call id.  A call may use the
result of another call, so the calls of a conversation form chains; they are
put in an order in which every input comes first.  Arguments are checked
against the tool's declared parameters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import cut_lineage, small_side
from eventlens.llm.running_totals import total_before

#: JSON type names, and how the type of a parsed value begins.
TYPES = {"string": "STRING", "integer": "BIGINT", "boolean": "BOOLEAN", "array": "ARRAY", "object": "OBJECT"}
NUMBERS = "^(BIGINT|DECIMAL|DOUBLE|FLOAT)"


def chain_depth(calls: DataFrame) -> DataFrame:
    """``(conv, call, depth)`` of ``calls(conv, call, input)``: how many inputs lie before a call.

    Each pass doubles the distance looked back, so chains of n calls take
    log(n) passes.  ``depth`` is NULL for calls on or behind a circle.
    """
    up = calls.select("conv", "call", F.col("input").alias("up"), F.col("input").isNotNull().cast("long").alias("depth"))
    for _ in range(calls.count().bit_length() + 1):
        up = cut_lineage(up)
        if up.where("up is not null").isEmpty():
            break
        above = up.select("conv", F.col("call").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        up = up.join(above, ["conv", "up"], "left").select(
            "conv", "call", F.col("next").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"))
    return up.select("conv", "call", F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))


def argument_problems(given: Column, declared: Column) -> Column:
    """What is wrong with parsed arguments ``given`` (a map of variants or NULL).

    ``declared`` is the tool's array of ``(parameter, type, required)``; NULL
    stands for an unknown tool.
    """
    def problem(p):
        kind = F.schema_of_variant(F.try_element_at(given, p["parameter"]))
        fits = F.when(p["type"] == "number", kind.rlike(NUMBERS))
        for name, start in TYPES.items():
            fits = fits.when(p["type"] == name, kind.startswith(start))
        return (F.when(~F.array_contains(F.map_keys(given), p["parameter"]), F.when(
                    p["required"], F.concat(F.lit("missing "), p["parameter"])))
                .when(~F.coalesce(fits, F.lit(False)), F.concat(F.lit("wrong type of "), p["parameter"])))

    names = F.transform(declared, lambda p: p["parameter"])
    extra = F.transform(F.array_except(F.map_keys(given), names), lambda n: F.concat(F.lit("undeclared "), n))
    return (F.when(declared.isNull(), F.array(F.lit("unknown tool")))
            .when(given.isNull(), F.array(F.lit("arguments are not a JSON object")))
            .otherwise(F.array_sort(F.array_compact(F.concat(F.transform(declared, problem), extra)))))


def link_tool_calls(calls: DataFrame, results: DataFrame, parameters: DataFrame) -> DataFrame:
    """One row per tool call, and per result that no call asked for.

    ``calls(conv_id, call_id, turn, tool, arguments, input_from)``,
    ``results(conv_id, call_id, turn, content)``,
    ``parameters(tool, parameter, type, required)``; ``arguments`` is JSON
    text and ``input_from`` the id of a call whose result this one uses.

    Returns ``conv_id, position, call_id, linked, problems, message``.
    Positions count a conversation's rows from 0, inputs first, then by turn;
    a long conversation is ordered in many tasks, one range of its rows each.
    ``message`` is JSON with sorted keys and without spaces.  If an id
    repeats, its earliest call and earliest result count.  A call without an
    id has no result and stays a row of its own.
    """
    no_id = F.concat(F.lit("?"), F.xxhash64("turn", "tool", "arguments").cast("string"))
    conv = F.struct(F.col("conv_id").isNull().alias("none"), F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("id"))
    asked = calls.select(
        conv.alias("conv"), F.coalesce(F.concat(F.lit("="), "call_id"), no_id).alias("call"),
        F.struct("turn", "tool", "arguments", "input_from", "conv_id", "call_id").alias("c"))
    asked = cut_lineage(asked.groupBy("conv", "call").agg(F.min("c").alias("c")))
    known = asked.select("conv", F.col("call").alias("wanted"))
    wanted = asked.select("conv", "call", F.concat(F.lit("="), "c.input_from").alias("wanted"))
    chains = wanted.join(known.withColumn("input", F.col("wanted")), ["conv", "wanted"], "left")
    depths = chain_depth(chains.select("conv", "call", "input"))

    no_call = F.concat(F.lit("!"), F.xxhash64("turn", "content").cast("string"))
    answers = results.select(conv.alias("conv"), F.coalesce(F.concat(F.lit("="), "call_id"), no_call).alias("call"),
                             F.struct("turn", "content", "conv_id", "call_id").alias("r"))
    answers = answers.groupBy("conv", "call").agg(F.min("r").alias("r"))
    declared = parameters.groupBy("tool").agg(F.array_sort(F.collect_set(
        F.struct("parameter", "type", "required"))).alias("declared"))

    linked = asked.join(depths, ["conv", "call"]).join(answers, ["conv", "call"], "full")
    linked = linked.withColumn("tool", F.col("c.tool")).join(small_side(declared), "tool", "left")
    parsed = F.try_parse_json("c.arguments")
    linked = linked.withColumns({
        "parsed": parsed, "given": F.try_variant_get(parsed, "$", "map<string,variant>")})
    has_call = F.col("c").isNotNull()
    order_problem = F.when(has_call & F.col("depth").isNull(), F.array(F.lit("circular input"))).otherwise(
        F.array().cast("array<string>"))
    no_answer = F.when(has_call & F.col("r").isNull(), F.array(F.lit("no result"))).otherwise(F.array().cast("array<string>"))
    problems = F.when(has_call, F.concat(argument_problems(F.col("given"), F.col("declared")), order_problem, no_answer)
                      ).otherwise(F.array(F.lit("no call")))
    message = F.to_json(F.struct(
        F.coalesce(F.col("parsed"), F.col("c.arguments").cast("variant")).alias("arguments"),
        F.coalesce("c.call_id", "r.call_id").alias("id"), F.col("r.content").alias("result"), F.col("tool").alias("tool")))
    rows = cut_lineage(linked.select(
        "conv", "call", F.coalesce("c.conv_id", "r.conv_id").alias("conv_id"),
        F.coalesce("c.call_id", "r.call_id").alias("call_id"),
        (has_call & F.col("r").isNotNull()).alias("linked"), problems.alias("problems"), message.alias("message"),
        F.coalesce("depth", F.lit((1 << 62))).alias("depth"),
        F.coalesce("c.turn", "r.turn", F.lit(-1)).cast("long").alias("turn"), F.lit(1).alias("one"))
        .repartitionByRange("conv", "depth", "turn", "call").withColumn("part", F.spark_partition_id()))
    placed = total_before(rows, ["conv"], ["part"], ["depth", "turn", "call"], "one", "position")
    return placed.select("conv_id", F.col("position").cast("long").alias("position"), "call_id", "linked", "problems", "message")
