"""Mixing sources to target weights with a low-discrepancy schedule.

The mixture is a sequence of slots, each holding a block of words of one source.
Slot ``i`` takes the ``i``-th point of the golden-ratio sequence, and the cumulative
target shares of the sources say whose slot it is, so every stretch of the mixture
is close to the target shares.  A source's documents are shuffled into one stream of
words, cut into equal blocks; its slots, ranked in order, join the blocks of that
stream, which starts over when it is used up.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.llm.storage import WORD, documents, stored, text_key, whole_rows

# Fractional part of the golden ratio in units of 2**-31.
GOLDEN_STEP, UNIT = 1327217885, 1 << 31


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Words each source contributes: ``source``, ``number``, ``source_size``, ``target``.

    Sources in code-point order, null last, take the weights in turn and share the
    total size.  No target exceeds ``max_repeats`` times its source; what a capped
    source leaves is shared by the others by weight.  There is one row per source,
    so the windows here hold no document.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("level", "number")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("number") % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * float(max_repeats)
    ranked = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("number", F.row_number().over(by_name) - 1)
        .withColumn("weight", weight)
        .withColumn("level", cap / F.col("weight"))
    )
    # Sources are capped in the order of cap / weight.  Once the share per weight no longer
    # exceeds a source's own level, it only falls, so the largest such share is the common one.
    rest = F.sum("source_size").over(everything) - F.coalesce(
        F.sum(cap).over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
    )
    open_weight = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    return (
        ranked.withColumn("share", rest / open_weight)
        .withColumn("common", F.max(F.when(F.col("share") <= F.col("level"), F.col("share"))).over(everything))
        .select("source", "number", "source_size", F.least(cap, F.col("common") * F.col("weight")).alias("target"))
    )


def slots(targets: DataFrame, total: int, sources: int, block_words: int) -> DataFrame:
    """The schedule: ``number`` of the source, ``rank`` among its slots, ``slot``.

    A source too small to be met by any point gets one closing slot.
    """
    spark = targets.sparkSession
    count = max(1, math.ceil(total / block_words))
    span = max(1, math.isqrt(count))
    upto = F.sum("target").over(Window.orderBy("number")) / max(total, 1)
    shares = targets.where("target > 0").select(
        "number", (upto - F.col("target") / max(total, 1)).alias("low"), upto.alias("high")
    )
    # Points meet shares on equal cells of [0, 1), so the range test is an equi-join.
    cells = shares.withColumn(
        "cell",
        F.explode(F.sequence(F.floor(F.col("low") * sources), F.least(F.floor(F.col("high") * sources), F.lit(sources)))),
    )
    point = ((F.col("slot") % UNIT) * GOLDEN_STEP % UNIT) / float(UNIT)
    points = spark.range(count).withColumnRenamed("id", "slot").withColumn("point", point)
    met = (
        points.withColumn("cell", F.floor(F.col("point") * sources))
        .join(cells, "cell")
        .where("point >= low AND point < high")
        .select("number", "slot", F.floor(F.col("slot") / span).alias("part"))
    )
    # Ranks in two steps, so that no task sees all slots of a large source.
    parts = met.groupBy("number", "part").count()
    earlier = Window.partitionBy("number").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("number", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    ranked = met.join(parts, ["number", "part"]).select(
        "number",
        (F.col("before") + F.row_number().over(Window.partitionBy("number", "part").orderBy("slot")) - 1).alias("rank"),
        "slot",
    )
    unmet = shares.join(ranked.select("number").distinct(), "number", "left_anti")
    return ranked.unionByName(
        unmet.select("number", F.lit(0).cast("long").alias("rank"), (F.col("number") + count).cast("long").alias("slot"))
    )


def mixture(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (1, 2, 3),
    max_repeats: int = 3,
    block_words: int = 2048,
) -> DataFrame:
    """What the mixture takes of every document.

    Returns one row per input row: ``id``, ``text_key``, ``size`` in words (null text: 0),
    ``source``, ``source_size``, ``target`` of the source, ``taken`` words with repeats, and
    ``starts``, the slots in which a copy of the document begins.  Texts of no words are
    taken zero times.  Repeated rows are separate documents.  The shuffle follows a hash
    of id and text, so reruns agree.
    """
    sizes = stored(
        docs.select(
            F.col(id_col).alias("id"),
            text_key(text_col).alias("text_key"),
            F.col(source_col).alias("source"),
            F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ).withColumn("shuffle", F.pmod(F.xxhash64("id", "text_key"), F.lit(UNIT))),
        "mixing-sizes",
    )
    targets = stored(source_targets(sizes, weights, max_repeats), "mixing-targets")
    total, sources = targets.agg(F.coalesce(F.sum("source_size"), F.lit(0)), F.count("*")).first()
    rows = sizes.count()
    schedule = stored(slots(targets, total, max(1, sources), block_words), "mixing-slots")
    blocks = (
        targets.join(schedule.groupBy("number").agg((F.max("rank") + 1).alias("slots")), "number", "left")
        .withColumn("goal", F.round("target").cast("long"))
        .withColumn("block", F.greatest(F.lit(1), F.ceil(F.col("goal") / F.coalesce("slots", F.lit(1)))))
    )
    # Positions in the shuffled stream, again in two steps.
    span = max(1, UNIT // max(1, math.isqrt(rows)))
    placed = sizes.join(blocks, sizes["source"].eqNullSafe(blocks["source"])).select(
        sizes["*"], "number", "source_size", "target", "goal", "block", F.floor(F.col("shuffle") / span).alias("part")
    )
    earlier = Window.partitionBy("number").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        placed.groupBy("number", "part")
        .agg(F.sum("size").alias("words"))
        .select("number", "part", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    )
    inside = Window.partitionBy("number", "part").orderBy("shuffle", "text_key", "id")
    placed = (
        placed.join(parts, ["number", "part"])
        .withColumn("row", F.row_number().over(inside))
        .withColumn("begin", F.col("before") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    )
    return _taken(placed, schedule, max_repeats)


def _taken(placed: DataFrame, schedule: DataFrame, max_repeats: int) -> DataFrame:
    """Joins each document's stretches of the repeated stream with the blocks of its source's slots."""

    def stretch(copy: Column) -> Column:
        low = copy * F.col("source_size") + F.col("begin")
        return F.struct(low.alias("low"), F.least(low + F.col("size"), F.col("goal")).alias("high"))

    copies = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), stretch), lambda s: s["low"] < s["high"]
    )
    pieces = F.flatten(
        F.transform(
            copies,
            lambda s: F.transform(
                F.sequence(F.floor(s["low"] / F.col("block")), F.floor((s["high"] - 1) / F.col("block"))),
                lambda r: F.struct(
                    r.alias("rank"),
                    (F.least(s["high"], (r + 1) * F.col("block")) - F.greatest(s["low"], r * F.col("block"))).alias("words"),
                    (s["low"] >= r * F.col("block")).alias("first"),
                ),
            ),
        )
    )
    key = ["number", "part", "row"]
    columns = ["id", "text_key", "source", "size", "source_size", "target"]
    spread = placed.select(*key, *columns, F.explode_outer(pieces).alias("piece")).select(*key, *columns, "piece.*")
    return (
        spread.join(schedule, ["number", "rank"], "left")
        .groupBy(*key, *columns)
        .agg(
            F.coalesce(F.sum(F.when(F.col("slot").isNotNull(), F.col("words"))), F.lit(0)).alias("taken"),
            F.array_sort(F.collect_list(F.when(F.col("first"), F.col("slot")))).alias("starts"),
        )
        .select(*columns, "taken", "starts")
    )


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mixture, in the order of its schedule: each whole row once per copy that begins in it."""
    plan = (
        mixture(docs, **options)
        .groupBy(F.col("id").alias("_id"), F.col("text_key").alias("_text_key"))
        .agg(F.flatten(F.collect_list("starts")).alias("_starts"))
        .where(F.size("_starts") > 0)
    )
    rows = whole_rows(docs, options.get("id_col", "doc_id"), options.get("text_col", "text"))
    joined = rows.alias("r").join(
        plan.alias("p"), F.col("r._id").eqNullSafe(F.col("p._id")) & (F.col("r._text_key") == F.col("p._text_key"))
    )
    return joined.select("_row", "r._id", F.explode("_starts").alias("_slot")).orderBy("_slot", "_id").select("_row.*")


def mixed_words(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mixture weighted 1, 2, 3 by source takes of every document."""
    return mixture(documents(spark, root)).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source"
    )
