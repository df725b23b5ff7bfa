"""Formatting conversations with tool calls as canonical JSON lines.

Results meet their calls by identifier in a hash join.  Calls are ordered so that each comes
after the calls whose results it uses, their arguments are checked against the tools' schemas,
and everything is written as JSON with sorted keys and no spare white space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.json import is_whole_json
from airledger.llm.storage import stored
from airledger.operators.ranks import with_position, with_running_count

CALLS = "array<struct<id:string,name:string,arguments:string,after:array<string>>>"

# JSON types by the first word of a variant's schema.
TYPES = {
    "string": ("STRING",),
    "integer": ("BIGINT",),
    "number": ("BIGINT", "DOUBLE", "DECIMAL"),
    "boolean": ("BOOLEAN",),
    "array": ("ARRAY",),
    "object": ("OBJECT",),
}


def argument_problem(name: Column, arguments: Column, tools: dict[str, dict]) -> Column:
    """What is wrong with a call's arguments, null if nothing.

    ``tools`` gives each tool's ``properties`` (name to type, or to an object with ``type`` and the
    texts allowed as ``enum``) and ``required`` names.
    """
    parsed = F.when(is_whole_json(arguments), F.try_parse_json(arguments))
    keys = F.json_object_keys(arguments)
    problem = F.lit("unknown tool")
    for tool, schema in tools.items():
        wrong = []
        for field, rule in schema["properties"].items():
            rule = {"type": rule} if isinstance(rule, str) else rule
            value = F.try_variant_get(parsed, f"$['{field}']", "variant")
            there = F.split(F.schema_of_variant(value), "[<(]")[0]
            missing = F.lit(f"missing {field}") if field in schema.get("required", ()) else F.lit(None)
            mistyped = F.when(~there.isin(*TYPES[rule["type"]]), f"{field} is not of type {rule['type']}")
            wrong.append(F.when(value.isNull(), missing).otherwise(mistyped))
            if "enum" in rule:
                wrong.append(F.when(~value.try_cast("string").isin(*rule["enum"]), F.lit(f"{field} is not allowed")))
        extra = F.array_except(keys, F.array(*map(F.lit, schema["properties"])))
        wrong.append(F.when(F.size(extra) > 0, F.concat(F.lit("unexpected "), F.array_min(extra))))
        problem = F.when(name == tool, F.coalesce(*wrong)).otherwise(problem)
    return F.when(parsed.isNull() | keys.isNull(), "arguments are no JSON object").otherwise(problem)


def call_order(calls: DataFrame, uses: DataFrame) -> DataFrame:
    """For every call its ``step``, one more than that of any call it uses, and ``turn``, no earlier than theirs.

    ``calls`` has ``call`` (a key) and ``turn``; ``uses`` has ``call`` and ``used``, keys too.  In each round
    calls that wait for nothing get their step, and one that waits for a call with a single open use
    waits for the call used there instead, so chains are shortened by half.  Calls that wait for
    each other in a circle, or for such a call, have a null ``step``.
    """
    nodes = stored(calls.select("call", "turn", F.lit(0).alias("step")), "chat-nodes")
    links = stored(uses.select("call", "used", F.lit(1).alias("steps")).distinct(), "chat-links")
    waiting = None
    while True:
        open_uses = links.groupBy("call").agg(F.count("*").alias("open"), F.first("used").alias("next"), F.first("steps").alias("more"))
        left = open_uses.count()
        if not left or left == waiting:
            break
        waiting = left
        ahead = nodes.join(open_uses, "call", "left").select(
            F.col("call").alias("used"), F.col("turn").alias("used_turn"), F.col("step").alias("used_step"), "open", "next", "more"
        )
        seen = stored(links.join(ahead, "used"), "chat-seen")
        single = (F.col("open") == 1) & (F.col("next") != F.col("used"))
        known = seen.where(F.col("open").isNull() | single).groupBy("call").agg(
            F.max("used_turn").alias("least_turn"), F.max(F.col("used_step") + F.col("steps")).alias("least_step")
        )
        later = [F.greatest("turn", "least_turn").alias("turn"), F.greatest("step", "least_step").alias("step")]
        nodes = stored(nodes.join(known, "call", "left").select("call", *later), "chat-nodes")
        used = F.when(single, F.col("next")).otherwise(F.col("used"))
        steps = F.when(single, F.col("steps") + F.col("more")).otherwise(F.col("steps"))
        open_links = seen.where("open IS NOT NULL").select("call", used.alias("used"), steps.alias("steps"))
        links = stored(open_links.groupBy("call", "used").agg(F.max("steps").alias("steps")), "chat-links")
    stuck = links.select("call").distinct().withColumn("stuck", F.lit(True))
    return nodes.join(stuck, "call", "left").select("call", "turn", F.when(F.col("stuck").isNull(), F.col("step")).alias("step"))


def format_chat(messages: DataFrame, tools: dict[str, dict]) -> DataFrame:
    """One row per message, and per tool call with its result, as canonical JSON.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls`` (see ``CALLS``) and
    ``tool_call_id`` for results (role ``tool``).  Returns ``conv_id``, ``turn``, ``step`` (null
    for messages), ``call_id``, ``problem`` and ``json``; sorted by the first four, nulls first, they
    are the conversation.

    An identifier may be used again: a result belongs to the latest call of its identifier that is
    not in a later turn, and so does a use (``after``), but a call does not use itself if there is an
    earlier one.  A use of an unknown identifier is none.  Every call and every result is
    kept: calls without a result, results without a call, further results of one call, and calls
    or results without an identifier say so in ``problem``.  No row holds a whole conversation, and
    one identifier may have most of all calls.
    """
    messages = messages.select(
        "conv_id", "turn", "role", "text", F.col("tool_calls").cast(CALLS).alias("tool_calls"), "tool_call_id"
    )
    calls = messages.select("conv_id", "turn", F.posexplode("tool_calls").alias("place", "c")).select("conv_id", "turn", "place", "c.*")
    results = messages.where("role = 'tool'").select("conv_id", F.col("tool_call_id").alias("id"), "turn", F.col("text").alias("result"))
    named = F.col("id").isNotNull() & F.col("conv_id").isNotNull()

    # Calls, uses and results of one identifier in the order in which they count.
    made = stored(calls.where(named).withColumn("key", F.expr("uuid()")), "chat-calls")
    users = made.select("conv_id", "turn", "key", F.col("id").alias("user"), F.explode(F.array_distinct("after")).alias("id"))
    events = (
        made.select("conv_id", "id", "turn", F.lit(0).alias("kind"), "place", "key")
        .unionByName(users.withColumn("kind", F.lit(1)), allowMissingColumns=True)
        .unionByName(results.where(named).withColumn("kind", F.lit(2)), allowMissingColumns=True)
        .withColumn("is_call", F.col("kind") == 0)
    )
    numbered = stored(with_running_count(events, ["conv_id", "id"], ["turn", "kind", "place"], "is_call", "number"), "chat-events")
    keys = numbered.where("kind = 0").select("conv_id", "id", "number", F.col("key").alias("call"))
    own = (F.col("user") == F.col("id")).cast("int")
    uses = numbered.where("kind = 1").withColumn("number", F.greatest(F.col("number") - own, F.lit(1)))
    uses = uses.join(keys, ["conv_id", "id", "number"]).select(F.col("key").alias("call"), F.col("call").alias("used"))
    steps = call_order(made.select(F.col("key").alias("call"), "turn"), uses).withColumnRenamed("turn", "from_turn")

    answers = numbered.where("kind = 2").select("conv_id", "id", "number", "turn", "result")
    answers = with_position(answers, ["conv_id", "id", "number"], ["turn"], "time")
    first = answers.where("number > 0 AND time = 1").join(keys, ["conv_id", "id", "number"])
    first = first.select("call", "result", F.lit(True).alias("answered"))
    linked = made.withColumnRenamed("key", "call").join(steps, "call").join(first, "call", "left").select(
        "conv_id", F.col("from_turn").alias("turn"), "step", "id", "name", "arguments", "result", "answered", F.lit(True).alias("called")
    )
    loose = answers.where("number = 0 OR time > 1").select(
        "conv_id", "turn", "id", "result", F.when(F.col("number") > 0, "further result").otherwise("result without a call").alias("loose")
    )
    nameless = calls.where(~named).select("conv_id", "turn", "id", "name", "arguments", F.lit(True).alias("called")).unionByName(
        results.where(~named), allowMissingColumns=True
    )
    nameless = nameless.withColumn("loose", F.lit("no identifier"))
    rows = linked.unionByName(loose, allowMissingColumns=True).unionByName(nameless, allowMissingColumns=True)
    problem = F.coalesce(
        F.col("loose"),
        F.when(F.col("step").isNull(), "waits for itself"),
        argument_problem(F.col("name"), F.col("arguments"), tools),
        F.when(F.col("answered").isNull(), "no result"),
    )
    arguments = F.when(is_whole_json(F.col("arguments")), F.try_parse_json("arguments"))
    arguments = F.coalesce(arguments, F.to_variant_object(F.struct(F.col("arguments").alias("text"))))
    tool_rows = rows.select(
        "conv_id",
        "turn",
        F.coalesce("step", F.lit(0)).alias("step"),
        F.col("id").alias("call_id"),
        problem.alias("problem"),
        F.to_json(F.struct(F.when(F.col("called"), arguments).alias("arguments"), "id", "name", "result")).alias("json"),
    )
    plain = messages.where("role IS NULL OR role <> 'tool'").select(
        "conv_id",
        "turn",
        F.lit(None).cast("int").alias("step"),
        F.lit(None).cast("string").alias("call_id"),
        F.lit(None).cast("string").alias("problem"),
        F.to_json(F.struct(F.col("text").alias("content"), "role")).alias("json"),
    )
    return plain.unionByName(tool_rows)
