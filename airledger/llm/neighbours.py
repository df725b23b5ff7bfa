"""Approximate nearest neighbours by multiprobe p-stable hashing.

A table projects vectors on a few Gaussian directions and cuts each projection into
slots; vectors with equal slots share a bucket.  A neighbour at distance r lands in a
slot near the query's with a probability that follows from the normal distribution, so
the buckets around a query are visited in the order of their chance to hold it, until
the chances add up to the wanted success.  All that is found is ranked by exact distance.
A query whose buckets hold too few vectors, as one far from all others, is compared with all.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.llm.storage import stored
from airledger.sources.tables import read_table

# Vectors, and queries, of a bucket that one task compares with each other at once.
BLOCK = 4096


@dataclass
class Tables:
    """Directions (table, function, component) and shifts of all tables, with slot width and neighbour distance."""

    directions: np.ndarray
    shifts: np.ndarray
    width: float
    near: float
    success: float

    @classmethod
    def fit(cls, sample: np.ndarray, tables: int, functions: int, success: float, seed: int = 11) -> Tables:
        """Slots twice as wide as the usual distance between a vector of the sample and its nearest other one."""
        near = 1.0
        if len(sample) > 1:
            square = (sample**2).sum(1)
            d = np.maximum(square[:, None] + square - 2 * sample @ sample.T, 0)
            np.fill_diagonal(d, np.inf)
            near = float(np.sqrt(np.quantile(d.min(1), 0.75))) or 1.0
        random = np.random.default_rng(seed)
        directions = random.standard_normal((tables, functions, sample.shape[1]))
        return cls(directions, random.random((tables, functions)), 2 * near, near, success)

    def _places(self, vectors: np.ndarray) -> np.ndarray:
        return np.einsum("nd,tfd->ntf", vectors, self.directions) / self.width + self.shifts

    @staticmethod
    def _key(slots: np.ndarray, table: np.ndarray) -> np.ndarray:
        key = table.astype(np.uint64) + np.uint64(1)
        for f in range(slots.shape[-1]):
            key = (key ^ slots[..., f].astype(np.int64).view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(32)
        return key.view(np.int64)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """One bucket per vector and table."""
        slots = np.floor(self._places(vectors))
        return self._key(slots, np.broadcast_to(np.arange(slots.shape[1]), slots.shape[:2]))

    def probes(self, vector: np.ndarray) -> np.ndarray:
        """Buckets of all tables around one vector, likeliest first, until the success is reached."""
        places = self._places(vector[None])[0]
        steps = np.array(list(itertools.product((-1, 0, 1), repeat=places.shape[1])))
        scale = self.width / self.near / math.sqrt(2)
        below = np.vectorize(math.erf)((np.arange(-1, 3)[:, None, None] - (places - np.floor(places))) * scale)
        chance = np.diff(below, axis=0) / 2
        out = []
        for t, table in enumerate(places):
            joint = np.prod([chance[steps[:, f] + 1, t, f] for f in range(len(table))], axis=0)
            order = np.argsort(-joint, kind="stable")
            n = int(np.searchsorted(np.cumsum(joint[order]), self.success)) + 1
            out.append(self._key(np.floor(table) + steps[order[:n]], np.full(min(n, len(order)), t)))
        return np.concatenate(out)


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def usable(vector: Column) -> Column:
    """Whether a vector is there, not zero, and holds finite numbers only."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 10,
    tables: int = 2,
    functions: int = 6,
    success: float = 0.9,
    max_sample: int = 2000,
) -> DataFrame:
    """The nearest vectors found for each query: ``query_id``, ``rank`` from 1, ``id``, ``distance``.

    Both frames have ``id`` and ``vector``.  Vectors that are null, zero or not finite, and those
    of another length than most, take no part; a query does not find its own id.  Ties go to the
    smaller id.  ``success`` is the chance, per table, to visit the bucket of a neighbour at the
    distance seen in a sample of at most ``max_sample`` vectors.  Equal vectors are searched once.
    """
    spark = vectors.sparkSession
    clean = vectors.select("id", F.col("vector").cast("array<double>").alias("vector")).where(usable(F.col("vector")))
    sizes = clean.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, id long, distance double")
    clean = clean.where(F.size("vector") == sizes["n"])
    # Of equal vectors only the first ids can be among the nearest.
    by_id = Window.partitionBy("vector").orderBy("id")
    distinct = stored(
        clean.withColumn("n", F.row_number().over(by_id))
        .where(F.col("n") <= count + 1)
        .groupBy("vector")
        .agg(F.array_sort(F.collect_list("id")).alias("ids")),
        "neighbours-vectors",
    )
    sample = distinct.orderBy(F.xxhash64("vector"), "ids").limit(max_sample).select("vector").toArrow()
    hashing = Tables.fit(_matrix(sample["vector"]), tables, functions, success)

    @F.arrow_udf("array<long>")
    def buckets(column: pa.Array) -> pa.Array:
        return pa.array(list(hashing.buckets(_matrix(column))), pa.list_(pa.int64()))

    @F.arrow_udf("array<long>")
    def probes(column: pa.Array) -> pa.Array:
        return pa.array([hashing.probes(v) for v in _matrix(column)], pa.list_(pa.int64()))

    base = stored(distinct.select("vector", "ids", F.explode(buckets("vector")).alias("bucket")), "neighbours-index")
    asked = queries.select(F.col("id").alias("query_id"), F.col("vector").cast("array<double>").alias("vector")).where(
        usable(F.col("vector")) & (F.size("vector") == sizes["n"])
    )
    asked = asked.withColumn("query", F.xxhash64("vector"))
    each = asked.select("query", "vector").dropDuplicates(["query"])
    visits = each.select("query", "vector", F.explode(F.array_distinct(probes("vector"))).alias("bucket"))
    # A common bucket is split into blocks of vectors and parts of queries, which meet in separate tasks.
    filled = base.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    visited = visits.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    sizes = stored(filled.join(visited, "bucket"), "neighbours-buckets")

    def compare(visits: pa.Table, members: pa.Table) -> pa.Table:
        query, at, distance = [], [], []
        if visits.num_rows and members.num_rows:
            here = _matrix(members["vector"])
            for q, v in zip(visits["query"].to_pylist(), _matrix(visits["vector"])):
                d = np.sqrt(((here - v) ** 2).sum(1))
                # All that tie with the last one count.
                best = np.flatnonzero(d <= np.partition(d, count)[count]) if len(d) > count + 1 else np.arange(len(d))
                query += [q] * len(best)
                at.append(best)
                distance.append(d[best])
        rows = np.concatenate([np.zeros(0, np.int64), *at])
        return pa.table(
            {
                "query": pa.array(query, pa.int64()),
                "ids": members["ids"].take(pa.array(rows)),
                "distance": np.concatenate([np.zeros(0), *distance]),
            }
        )

    def compared(visits: DataFrame, members: DataFrame) -> DataFrame:
        """Candidates from all pairs of a block and a part; both frames have ``bucket``, ``blocks`` and ``parts``."""

        def copies(n: str) -> Column:
            return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))

        keys = ["bucket", "block", "part"]
        visits = visits.select("bucket", copies("blocks").alias("block"), F.pmod("query", "parts").alias("part"), "query", "vector")
        members = members.select("bucket", F.pmod(F.xxhash64("vector"), "blocks").alias("block"), copies("parts").alias("part"), "vector", "ids")
        met = visits.groupBy(*keys).cogroup(members.groupBy(*keys)).applyInArrow(compare, "query long, ids array<long>, distance double")
        return met.select("query", "distance", F.explode("ids").alias("id"))

    def ranked(asked: DataFrame, found: DataFrame) -> DataFrame:
        """The hits of each row of ``asked`` but itself, nearest first."""
        nearest_first = Window.partitionBy("query").orderBy("distance", "id")
        lists = (
            found.dropDuplicates(["query", "id"])
            .withColumn("n", F.row_number().over(nearest_first))
            .where(F.col("n") <= count + 1)
            .groupBy("query")
            .agg(F.array_sort(F.collect_list(F.struct("distance", "id"))).alias("found"))
        )
        others = F.slice(F.filter("found", lambda x: x["id"] != F.col("query_id")), 1, count)
        return asked.join(lists, "query", "left").select("query_id", "query", "vector", F.coalesce(others, F.array()).alias("hits"))

    hashed = stored(ranked(asked, compared(visits.join(sizes, "bucket"), base.join(sizes, "bucket"))), "neighbours-found")
    vectors_there, ids_there = distinct.agg(F.count("*"), F.sum(F.size("ids"))).first()
    enough = F.size("hits") >= min(count, ids_there)
    few = hashed.where(~enough)
    lonely = few.select("query").distinct().count()
    if lonely:
        shape = [F.lit(0).alias("bucket"), *(F.lit(-(-n // BLOCK)).cast("long").alias(c) for n, c in ((vectors_there, "blocks"), (lonely, "parts")))]
        exact = ranked(few.drop("hits"), compared(few.select("query", "vector", *shape).dropDuplicates(["query"]), distinct.select("*", *shape)))
        hashed = hashed.where(enough).unionByName(exact)
    return hashed.select("query_id", F.posexplode("hits").alias("rank", "hit")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "hit.id", "hit.distance"
    )


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = read_table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest(vectors, vectors.where("id % 100 = 0")).select(
        "query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("vec_id"), F.col("distance").alias("score")
    )
