"""Tool calls in chat data: linked to their results, ordered, validated, written as canonical JSON.

Calls and results meet in a hash join on conversation and call id.  A call may need the results of
others; it is placed one level after the last of them, level by level, so each round touches only
calls whose needs were met in the round before.  JSON is parsed, checked and written with Spark's
variant type, which keeps keys in order, and equal numbers are written alike: equal content gives
equal text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tripweave.session import cut_lineage

#: JSON types a parameter may have, as Spark names them in a variant's schema.
_TYPES = {"string": r"^STRING$", "number": r"^(BIGINT|DOUBLE|DECIMAL.*)$",
          "boolean": r"^BOOLEAN$", "array": r"^ARRAY<.*", "object": r"^OBJECT<.*"}


#: JSON falls apart into strings, numbers and what stands between them.
_TOKEN = r'"(?:[^"\\]++|\\.)*+"|-?\d[\d.eE+-]*+|[^"\d-]++'
#: Longest number that is written without an exponent.
_PLAIN_DIGITS = 38


def _plain_number(number: F.Column) -> F.Column:
    """The form that all equal numbers share: 100 for 1e2 and 100.0, 0.5 for 5E-1, an exponent only for very long ones."""
    mantissa = F.regexp_extract(number, r"^-?([\d.]+)", 1)
    exponent = F.coalesce(F.regexp_extract(number, r"[eE]\+?(-?\d+)$", 1).try_cast("int"), F.lit(0))
    digits = F.regexp_replace(F.translate(mantissa, ".", ""), "^0+", "")
    kept = F.regexp_replace(digits, "0+$", "")
    # the number is `kept` times this power of ten
    power = exponent - F.length(F.regexp_extract(mantissa, r"\.(\d*)$", 1)) + F.length(digits) - F.length(kept)
    padded = F.lpad(kept, F.greatest(F.length(kept), 1 - power), "0")
    written = (F.when(power.between(0, _PLAIN_DIGITS - F.length(kept)), F.concat(kept, F.repeat(F.lit("0"), power)))
               .when(power.between(-_PLAIN_DIGITS, -1), F.concat(
                   F.substring(padded, F.lit(1), F.length(padded) + power), F.lit("."), F.right(padded, -power)))
               .otherwise(F.concat(kept, F.lit("E"), power)))
    return F.when(kept == "", "0").otherwise(F.concat(F.when(number.startswith("-"), "-").otherwise(""), written))


def _equal_numbers(text: F.Column) -> F.Column:
    """JSON text with equal numbers written alike; strings stay as they are."""
    tokens = F.regexp_extract_all(text, F.lit(_TOKEN), F.lit(0))
    written = F.transform(tokens, lambda t: F.when(t.rlike(r'^-?\d[^"]*[.E]'), _plain_number(t)).otherwise(t))
    return F.when(text.rlike(r"\d[.E]"), F.array_join(written, "")).otherwise(text)


def canonical_json(text: F.Column) -> F.Column:
    """Compact JSON with sorted keys and equal numbers written alike; null where the text is not JSON."""
    return _equal_numbers(F.to_json(F.try_parse_json(text)))


def _has_type(value: F.Column, kind: str) -> F.Column:
    """Whether a variant has a JSON type; every whole number is an integer, however it was written."""
    if kind == "integer":
        return _equal_numbers(F.to_json(value)).rlike(r"^-?\d+(E\d+)?$")
    return F.schema_of_variant(value).rlike(_TYPES[kind])


def argument_errors(tool: F.Column, arguments: F.Column, schemas: dict[str, dict[str, tuple[str, bool]]]) -> F.Column:
    """What is wrong with a call: a sorted array of messages, empty if nothing is.

    ``schemas`` gives each tool's parameters as name -> (JSON type, required).
    """
    value = F.try_parse_json(arguments)
    is_object = F.schema_of_variant(value).startswith("OBJECT<")
    names = F.json_object_keys(F.to_json(value))
    checks = F.when(~tool.isin(*schemas) | tool.isNull(), F.array(F.lit("unknown tool")))
    for name, parameters in schemas.items():
        found = []
        for parameter, (kind, required) in parameters.items():
            given = F.try_variant_get(value, f"$['{parameter}']", "variant")
            if required:
                found.append(F.when(given.isNull(), f"missing {parameter}"))
            found.append(F.when(given.isNotNull() & ~_has_type(given, kind), f"{parameter} is not {kind}"))
        extra = F.transform(F.array_except(names, F.array(*map(F.lit, parameters)).cast("array<string>")),
                            lambda n: F.concat(F.lit("unexpected "), n))
        checks = checks.when(tool == name, F.array_sort(F.concat(F.array_compact(F.array(*found).cast("array<string>")), extra)))
    return F.when(value.isNull() | ~is_object, F.array(F.lit("arguments are not a JSON object"))).otherwise(checks)


def _levels(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, level): 0 without needs, else one more than the highest needed call.

    Needs that name no call of the conversation are ignored.  Calls on or behind a cycle get no row.
    """
    known = calls.select("conv_id", F.col("call_id").alias("need")).distinct()
    needs = cut_lineage(calls.select("conv_id", "call_id", F.explode("needs").alias("need")).distinct().join(
        known, ["conv_id", "need"]))
    waiting = needs.groupBy("conv_id", "call_id").agg(F.count("*").alias("open"))
    placed = calls.select("conv_id", "call_id").distinct().join(waiting, ["conv_id", "call_id"], "left_anti")
    newest = cut_lineage(placed.withColumn("level", F.lit(0)))
    done, waiting, level = newest, cut_lineage(waiting), 0
    while not newest.isEmpty() and not waiting.isEmpty():
        level += 1
        met = needs.join(newest.select("conv_id", F.col("call_id").alias("need")), ["conv_id", "need"]).groupBy(
            "conv_id", "call_id").agg(F.count("*").alias("met"))
        waiting = cut_lineage(waiting.join(met, ["conv_id", "call_id"], "left").select(
            "conv_id", "call_id", (F.col("open") - F.coalesce("met", F.lit(0))).alias("open")))
        newest = waiting.filter("open = 0").select("conv_id", "call_id", F.lit(level).alias("level"))
        done, waiting = done.unionByName(newest), waiting.filter("open > 0")
    return done


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict[str, tuple[str, bool]]]) -> DataFrame:
    """One row per call or unmatched result, with status, level, errors and a canonical message.

    ``calls``: conv_id, call_id, tool, arguments (JSON text), needs (array of call ids).
    ``results``: conv_id, call_id, result (JSON or plain text).  ``status`` is linked, unanswered
    (no result), orphan (no call) or cyclic (its needs form a circle).  ``level`` orders calls so
    that each follows all it needs.  Null needs count as none; null ids match nothing.  A call
    with several results gives a row for each.
    """
    calls = calls.select("conv_id", "call_id", "tool", "arguments", F.coalesce(
        "needs", F.array().cast("array<string>")).alias("needs"), F.lit(True).alias("called"))
    answers = results.select("conv_id", "call_id", "result", F.lit(True).alias("answered"))
    rows = calls.join(answers, ["conv_id", "call_id"], "full").join(
        _levels(calls.filter("conv_id is not null and call_id is not null")), ["conv_id", "call_id"], "left")
    errors = F.when(F.col("called"), argument_errors(F.col("tool"), F.col("arguments"), schemas))
    status = (F.when(F.col("called").isNull(), "orphan").when(F.col("answered").isNull(), "unanswered")
              .when(F.col("level").isNull(), "cyclic").otherwise("linked"))
    quoted = F.try_variant_get(F.try_parse_json(F.to_json(F.array("result"))), "$[0]", "variant")
    message = F.to_json(F.struct(  # fields in the order of their names, as in every object inside
        F.try_parse_json("arguments").alias("arguments"), F.col("call_id").alias("id"),
        F.coalesce(F.try_parse_json("result"), quoted).alias("result"), "tool"))
    return rows.select("conv_id", "call_id", "tool", status.alias("status"), "level",
                       errors.alias("errors"), message.alias("message")).withColumn("message", _equal_numbers(F.col("message")))
