"""Chat formatting: linking tool calls with their results, in a valid order, as canonical JSON.

Assistant turns hold calls, tool turns hold results. A result names its call, and a call may use the
results of others: an argument ``{"result_of": "ID"}`` stands for what call ID returned. Calls and
results are joined by conversation and identifier. Calls get levels, 0 for those that use no
result and otherwise one more than the highest level they use, found by joining each level to the
next; ordering by level puts every call after all that it needs.

Input turns: ``conv_id``, ``turn``, ``role``, ``text``, ``calls`` (array of structs ``id``, ``name``,
``arguments``, the last one a JSON text) and ``call_id`` (the call that a tool turn answers).

Cases: a call without a result, or whose identifier is null, has a null result; of several results
the earliest counts, ties by text; a repeated identifier in one conversation belongs to its earliest
call, and the others are reported as repeated; calls that need each other or an unknown call
have no level and come last; arguments that are not a JSON object are invalid; results without a call
are left out of ``linked_calls``, and ``unlinked_results`` lists them. Repeated turns are kept apart, and a turn
may have a null in any column. An empty table gives an empty result.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.session import materialize

CHECKS = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict}


def canonical(value: object) -> str:
    """JSON with sorted keys, without blanks, characters as they are."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def problems_of(name: str, arguments: object, schemas: dict[str, dict]) -> list[str]:
    """What is wrong with a call's arguments, by a JSON schema with types, required names and allowed values."""
    if name not in schemas:
        return ["unknown tool"]
    if not isinstance(arguments, dict):
        return ["arguments are not an object"]
    schema = schemas[name]
    known, found = schema.get("properties", {}), []
    found += [f"missing {k}" for k in schema.get("required", []) if k not in arguments]
    for k, value in sorted(arguments.items()):
        if k not in known:
            found += [] if schema.get("additionalProperties", True) else [f"unexpected {k}"]
        elif not (isinstance(value, dict) and set(value) == {"result_of"}):
            kind = known[k].get("type")
            if kind and (not isinstance(value, CHECKS[kind]) or isinstance(value, bool) and kind in ("integer", "number")):
                found.append(f"{k} is not of type {kind}")
            elif "enum" in known[k] and value not in known[k]["enum"]:
                found.append(f"{k} is not an allowed value")
    return found


def parsed(text: str | None) -> object:
    def fail(constant: str) -> None:
        raise ValueError(constant)
    try:
        return json.loads(text or "", parse_constant=fail)
    except (ValueError, RecursionError):
        return None


def calls_of(turns: DataFrame, *keep: str) -> DataFrame:
    """One row per call: where it stands, and whether its identifier was used before. Columns in ``keep`` stay."""
    rows = turns.where("role = 'assistant'").select(*keep, "conv_id", "turn", F.posexplode("calls").alias("at", "_call")).select(
        *keep, "conv_id", "turn", "at", F.col("_call.id").alias("id"), F.col("_call.name").alias("name"), F.col("_call.arguments").alias("arguments"))
    first = Window.partitionBy("conv_id", "id").orderBy("turn", "at", "name", "arguments", *keep)
    return rows.withColumn("repeated", F.col("id").isNotNull() & (F.row_number().over(first) > 1))


def levels(calls: DataFrame) -> DataFrame:
    """``(conv_id, id, level)`` of every call whose needs can be met, by joining each level to the next.

    Each round settles one more level, so there are as many rounds as the longest chain of calls.
    """
    used = r'\{\s*"result_of"\s*:\s*"([^"]*)"\s*\}'
    nodes = calls.where("id IS NOT NULL AND NOT repeated").select(
        "conv_id", "id", F.array_distinct(F.regexp_extract_all(F.coalesce("arguments", F.lit("")), F.lit(used), F.lit(1))).alias("needs"))
    nodes = materialize(nodes)
    done = materialize(nodes.where("size(needs) = 0").select("conv_id", "id", F.lit(0).alias("level")))
    needs = materialize(nodes.where("size(needs) > 0").select("conv_id", "id", F.size("needs").alias("wanted"), F.explode("needs").alias("need")))
    level, latest = 0, done
    while level == 0 or latest.limit(1).count():
        level += 1
        met = needs.join(done.select("conv_id", F.col("id").alias("need")), ["conv_id", "need"]).groupBy(
            "conv_id", "id", "wanted").count().where("count = wanted").select("conv_id", "id")
        latest = materialize(met.join(done, ["conv_id", "id"], "left_anti").withColumn("level", F.lit(level)))
        done = done.union(latest)
    return done


def judged_calls(turns: DataFrame, schemas: dict[str, dict], *keep: str) -> DataFrame:
    """Every call with its ``level``, its ``problems`` and its ``message``: the call with its result as canonical JSON."""
    calls = materialize(calls_of(turns, *keep))
    answers = turns.where("role = 'tool' AND call_id IS NOT NULL").groupBy("conv_id", F.col("call_id").alias("id")).agg(
        F.min(F.struct("turn", "text")).alias("_answer"))
    whole = calls.join(answers.withColumn("repeated", F.lit(False)), ["conv_id", "id", "repeated"], "left").join(
        levels(calls).withColumn("repeated", F.lit(False)), ["conv_id", "id", "repeated"], "left")

    @F.pandas_udf("struct<problems: array<string>, message: string>")
    def formatted(call_id: pd.Series, name: pd.Series, arguments: pd.Series, repeated: pd.Series, result: pd.Series) -> pd.DataFrame:
        out = []
        for i, n, a, again, r in zip(call_id, name, arguments, repeated, result):
            value = parsed(a)
            found = problems_of(n, value, schemas) + ["repeated identifier"] * bool(again) + ["no identifier"] * (i is None)
            message = {"id": i, "name": n, "arguments": value if value is not None else a, "result": r}
            out.append((found, canonical(message)))
        return pd.DataFrame(out, columns=["problems", "message"])

    unmet = F.when(F.col("level").isNull() & F.col("id").isNotNull() & ~F.col("repeated"),
                   F.array(F.lit("needs cannot be met"))).otherwise(F.array().cast("array<string>"))
    return whole.withColumn("_out", formatted("id", "name", "arguments", "repeated", "_answer.text")).select(
        *keep, "conv_id", "turn", "at", "id", "level", F.concat("_out.problems", unmet).alias("problems"), F.col("_out.message").alias("message"))


def linked_calls(turns: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """Every call as a row, in an order that respects needs: see the columns below.

    ``conv_id``, ``position`` (from 0 in its conversation), ``turn``, ``call_id``, ``level``, ``valid``,
    ``problems`` and ``message``: the call with its result as canonical JSON.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("level").asc_nulls_last(), "turn", "at", "id")
    return judged_calls(turns, schemas).select(
        "conv_id", (F.row_number().over(order) - 1).alias("position"), "turn", F.col("id").alias("call_id"), "level",
        (F.size("problems") == 0).alias("valid"), "problems", "message")


def formatted_turns(turns: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """Every turn as a row: ``conv_id``, ``turn``, ``role``, ``call_id``, ``n_calls``, ``n_invalid`` and ``message``.

    ``message`` is canonical JSON with the ``role``, the whole text as ``content``, and what links it: an assistant
    turn's ``tool_calls`` with their results, each after those it needs, and a tool turn's ``tool_call_id``. A conversation
    is its messages by ``turn``, and a tool's answer follows the turn of its call. Null fields are left out.
    """
    turns = materialize(turns.select("conv_id", "turn", "role", "text", "calls", "call_id", F.monotonically_increasing_id().alias("_turn")))
    # A turn's calls come from one row, so they fit into one again.
    call = F.struct(F.coalesce("level", F.lit(1 << 30)).alias("level"), "at", "message", (F.size("problems") > 0).alias("invalid"))
    made = judged_calls(turns, schemas, "_turn").groupBy("_turn").agg(F.array_sort(F.collect_list(call)).alias("_made"))

    @F.pandas_udf("string")
    def message(role: pd.Series, text: pd.Series, call_id: pd.Series, made: pd.Series) -> pd.Series:
        out = []
        for r, t, i, m in zip(role, text, call_id, made):
            fields = {"role": r, "content": t, "tool_call_id": i, "tool_calls": None if m is None else [json.loads(c) for c in m]}
            out.append(canonical({k: v for k, v in fields.items() if v is not None}))
        return pd.Series(out, dtype=object)

    return turns.join(made, "_turn", "left").select(
        "conv_id", "turn", "role", "call_id", F.coalesce(F.size("_made"), F.lit(0)).alias("n_calls"),
        F.coalesce(F.size(F.filter("_made", lambda c: c["invalid"])), F.lit(0)).alias("n_invalid"),
        message("role", "text", "call_id", "_made.message").alias("message"))


def unlinked_results(turns: DataFrame) -> DataFrame:
    """Tool turns that answer no call of their conversation."""
    calls = calls_of(turns).select("conv_id", F.col("id").alias("call_id"))
    return turns.where("role = 'tool'").join(calls, ["conv_id", "call_id"], "left_anti")
