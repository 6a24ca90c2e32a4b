"""Chat turns with their tool calls linked, ordered, checked and written as canonical JSON.

Works on a table of messages, with Spark SQL functions alone:

* ``conv_id, turn, role, text``: the conversation, its order, who speaks and what;
* ``call_id``: for a tool's result, the call it answers;
* ``calls``: for an assistant's turn, an array of ``id``, ``name``, ``arguments``
  (JSON text) and ``after`` (ids of the calls whose results it needs).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freqboard.llm.tables import stored
from freqboard.session import new_work_dir

#: JSON kinds and the types Spark reports for them.
KINDS = {
    "string": "^STRING", "integer": "^(BIGINT|DECIMAL\\([0-9]+,0\\))", "number": "^(BIGINT|DECIMAL|DOUBLE|FLOAT)",
    "boolean": "^BOOLEAN", "array": "^ARRAY", "object": "^(OBJECT|STRUCT)", "null": "^VOID",
}


def references(calls: DataFrame, results: DataFrame) -> DataFrame:
    """``what, source, latest, first, number``: which call every id in ``calls`` and ``results`` means.

    ``what`` is ``call``, ``wait`` (an id in ``after``) or ``result``; ``source``
    is the ``key`` of its row. An id may be used again: ``latest`` is its latest
    call so far, ``first`` its first in the conversation, and ``number`` counts
    them. A result follows calls of earlier turns, a wait also those of its own
    turn, but a call that waits for its own id means an earlier one. Only ids and
    places are sorted here, not texts.
    """
    none = F.lit(None).cast("bigint")
    made = calls.select(
        "conv_id", "id", "turn", F.lit("call").alias("what"), F.lit(1).alias("rank"), "position",
        F.xxhash64("name", "arguments").alias("digest"), F.col("key").alias("source"), F.col("key").alias("call"),
    )
    waits = calls.select("conv_id", "turn", "position", "key", F.col("id").alias("own"), F.explode(F.array_distinct("after")).alias("id"))
    waits = waits.select(
        "conv_id", "id", "turn", F.lit("wait").alias("what"), F.when(F.col("id") == F.col("own"), 0).otherwise(2).alias("rank"),
        "position", F.lit(0).cast("bigint").alias("digest"), F.col("key").alias("source"), none.alias("call"),
    )
    answers = results.where("turn is not null").select(
        "conv_id", F.col("call_id").alias("id"), "turn", F.lit("result").alias("what"), F.lit(0).alias("rank"),
        F.lit(0).alias("position"), F.lit(0).cast("bigint").alias("digest"), F.col("key").alias("source"), none.alias("call"),
    )
    events = made.unionByName(waits).unionByName(answers).where("conv_id is not null and id is not null")
    order = Window.partitionBy("conv_id", "id").orderBy(F.col("turn").asc_nulls_last(), "rank", "position", "digest")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everywhere = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return stored(events.select(
        "what", "source", F.last("call", True).over(so_far).alias("latest"), F.first("call", True).over(everywhere).alias("first"),
        F.count("call").over(so_far).alias("number"),
    ), "references")


def topological_steps(calls: DataFrame, waits: DataFrame) -> DataFrame:
    """``calls`` with ``step``: 0 for a call that waits for none, else one more than the latest it waits for.

    ``waits`` has the ``key`` of a call and that of a call it needs. Calls that
    wait for each other in a circle, or for such calls, have a null step. One
    round per step settles the calls whose predecessors are all settled. Each
    round adds a part to one table, which is read as a whole in the end.
    """
    spark, steps, step = calls.sparkSession, new_work_dir(calls.sparkSession, "steps"), 0
    fresh = calls.select("key").join(waits, "key", "left_anti")
    while True:
        fresh.select("key").write.parquet(f"{steps}/step={step}")
        done = spark.read.schema("key bigint").parquet(f"{steps}/step={step}")
        if step and done.isEmpty():
            break
        left = stored(waits.join(done.select(F.col("key").alias("needed")), "needed", "left_anti"), "waits")
        fresh, waits, step = waits.select("key").distinct().join(left, "key", "left_anti"), left, step + 1
    return calls.join(spark.read.schema("key bigint, step int").parquet(steps), "key", "left")


def argument_faults(arguments: Column, parameters: Column) -> Column:
    """What is wrong with parsed ``arguments``, sorted; ``parameters`` hold ``name``, ``kind``, ``required``."""
    given = arguments.cast("map<string,variant>")

    def fault(parameter: Column) -> Column:
        value = F.element_at(given, parameter["name"])
        kind = F.schema_of_variant(value)
        pattern = F.element_at(F.create_map(*[F.lit(x) for pair in KINDS.items() for x in pair]), parameter["kind"])
        missing = ~F.map_contains_key(given, parameter["name"])
        return F.when(missing & parameter["required"], F.concat(F.lit("missing "), parameter["name"])).when(
            ~missing & ~F.coalesce(F.regexp(kind, pattern), F.lit(False)), F.concat(F.lit("wrong type "), parameter["name"])
        )

    listed = F.transform(parameters, lambda parameter: parameter["name"])
    unknown = F.transform(F.array_except(F.map_keys(given), listed), lambda name: F.concat(F.lit("unknown "), name))
    return F.sort_array(F.array_compact(F.concat(F.transform(parameters, fault), unknown)))


def checked_calls(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """``calls`` with ``faults`` and ``canonical``, their arguments as canonical JSON.

    ``tools`` has one row per tool: ``name`` and ``parameters``. Canonical JSON
    has its keys sorted at every depth and no white space; it is null where the
    arguments are no JSON object.
    """
    known = tools.select("name", "parameters")
    parsed = calls.join(known, "name", "left").withColumn("parsed", F.try_parse_json("arguments"))
    is_object = F.coalesce(F.schema_of_variant("parsed").startswith("OBJECT"), F.lit(False))
    parsed = parsed.withColumn("parsed", F.when(is_object, F.col("parsed")))
    return parsed.withColumn(
        "faults", F.when(F.col("parameters").isNull(), F.array(F.lit("unknown tool")))
        .when(F.col("parsed").isNull(), F.array(F.lit("arguments are no object")))
        .otherwise(argument_faults(F.col("parsed"), F.col("parameters")))
    ).withColumn("canonical", F.to_json("parsed")).drop("parsed", "parameters")


def formatted_messages(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """``conv_id, turn, step, call_id, faults, message``: a canonical JSON object for each turn and call.

    Sorted by ``turn`` (nulls last), ``step`` and ``call_id`` within a conversation,
    the rows are in an order that can be run: a call stands after those it waits
    for. Steps order the calls of one turn; a call that waits for one of a later turn
    has the fault ``later turn``.
    Conversations are never gathered whole, only the places of each id.

    Every call has a row, also with the fault ``missing id`` or ``repeated id``
    (used by an earlier call of the conversation). A tool's result belongs to the
    latest earlier call of its id and stands inside it. Results without such a
    call (``no call``), further results of a call (``surplus result``) and all
    other turns have rows of their own. Calls in a circle have a null step and
    the fault ``circular``. Ids in ``after`` that name no call are ignored.
    """
    # Keys are fixed once they are written.
    calls = messages.select("conv_id", "turn", F.posexplode("calls").alias("position", "call")).select(
        "conv_id", "turn", "position", "call.id", "call.name", "call.arguments", "call.after"
    )
    calls = stored(calls.withColumn("key", F.monotonically_increasing_id()), "calls")
    results = messages.where("role = 'tool'").select("conv_id", "turn", "role", "text", "call_id")
    results = stored(results.withColumn("key", F.monotonically_increasing_id()), "results")
    meant = references(calls, results)

    answers = results.join(
        meant.where("what = 'result' and latest is not null").select(F.col("source").alias("key"), F.col("latest").alias("call")),
        "key", "left",
    )
    taken = answers.where("call is not null").groupBy("call").agg(
        F.min(F.struct("turn", F.col("text").alias("result"), F.col("key").alias("result_key"))).alias("answer")
    )
    taken = stored(taken.select(F.col("call").alias("key"), "answer.result", "answer.result_key"), "answers")
    others = answers.join(taken.select(F.col("result_key").alias("key")), "key", "left_anti").withColumn(
        "faults", F.array(F.when(F.col("call").isNull(), "no call").otherwise("surplus result"))
    )
    turns = messages.where("role is null or role != 'tool'").withColumn("faults", F.array().cast("array<string>"))
    columns = ["conv_id", "turn", "role", "text", "call_id", "faults"]
    plain = turns.select(columns).unionByName(others.select(columns)).select(
        "conv_id", "turn", F.lit(-1).alias("step"), "call_id", "faults",
        F.to_json(F.struct(F.col("text").alias("content"), "role")).alias("message"),
    )

    turn_of = calls.select(F.col("key").alias("needed"), F.col("turn").alias("needed_turn"))
    waits = meant.where("what = 'wait'").select(F.col("source").alias("key"), F.coalesce("latest", "first").alias("needed"))
    waits = stored(waits.distinct().join(turn_of, "needed").join(calls.select("key", "turn"), "key"), "waits")
    calls = topological_steps(calls, waits.where("needed_turn <=> turn").select("key", "needed"))
    is_later = F.col("turn").isNotNull() & F.coalesce(F.col("needed_turn") > F.col("turn"), F.lit(True))
    too_early = waits.where(is_later).select("key", F.lit(True).alias("too_early")).distinct()
    repeated = meant.where("what = 'call' and number > 1").select(F.col("source").alias("key"), F.lit(True).alias("repeated"))
    calls = checked_calls(calls.join(taken, "key", "left").join(repeated, "key", "left")
                          .join(too_early, "key", "left"), tools)
    more = F.array_compact(F.array(
        F.when(F.col("id").isNull(), "missing id"), F.when(F.col("repeated"), "repeated id"),
        F.when(F.col("step").isNull(), "circular"), F.when(F.col("too_early"), "later turn"),
    ))
    # Raw JSON is put into JSON as parsed values, whose keys stay sorted.
    linked = calls.select(
        "conv_id", "turn", "step", F.col("id").alias("call_id"), F.concat("faults", more).alias("faults"),
        F.to_json(F.struct(
            F.try_parse_json("canonical").alias("arguments"), F.col("id"), F.col("name"), F.col("result"),
            F.lit("call").alias("role"),
        )).alias("message"),
    )
    return plain.unionByName(linked)
