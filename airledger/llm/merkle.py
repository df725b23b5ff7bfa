"""A Merkle manifest of a dataset: one digest for all its records, and a proof for each.

The records of a group are the leaves of a binary tree, the groups' roots those of another.
Every node is labelled with the interval of leaf places that it covers, so who contains whom
follows from the labels alone: a node's parent is the interval of twice the width around it,
and what is left of the parent without the node is its sibling.

Trees are grown several levels at a time.  The nodes of a level fall into buckets of
``2**BAND`` neighbours, which share one ancestor that many levels up; a bucket is one row, and
joining it with the bucket that contains its ancestor attaches the rest of the proof.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm.storage import documents, stored
from airledger.operators.ranks import with_position

BAND = 8
PATH = "array<struct<sibling:string,before:boolean>>"


def joint_digest(*texts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of texts put together."""
    return F.sha2(F.concat(*texts).cast("binary"), 256)


def record_digest(*values: Column) -> Column:
    """A record's digest: per value its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return joint_digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _levels(digests: Column, count: Column) -> Column:
    """``digests`` of a bucket's nodes, then of the level above them, and so on ``count`` times."""

    def above(levels: Column, _: Column) -> Column:
        below = levels[F.size(levels) - 1]
        pairs = F.sequence(F.lit(0), F.ceil(F.size(below) / 2).cast("int") - 1)
        return F.concat(
            levels, F.array(F.transform(pairs, lambda i: joint_digest(F.get(below, 2 * i), F.coalesce(F.get(below, 2 * i + 1), F.lit("")))))
        )

    steps = F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(steps, F.array(digests), above)


def _siblings(place: Column, levels: Column) -> Column:
    """What remains of each ancestor of the leaf at ``place`` without the next lower one, from the bottom up."""

    def sibling(level: Column, number: Column) -> Column:
        width = F.call_function("shiftleft", F.lit(1), number)
        low = place - place % width
        parent = place - place % (2 * width)
        before = parent < low
        rest = F.when(before, parent).otherwise(low + width)
        return F.struct(F.get(level, (rest / width).cast("int")).alias("sibling"), before.alias("before"))

    return F.transform(F.slice(levels, 1, F.size(levels) - 1), sibling)


def _grow(leaves: DataFrame) -> DataFrame:
    """Root and path of every leaf.

    ``leaves`` has ``tree``, ``place`` (from 0), ``digest`` and ``item``; returned are ``tree``, ``item``,
    ``root`` and ``path``.
    """
    counts = leaves.groupBy("tree").agg(F.count("*").alias("n"))
    # The number of levels above n leaves is the number of binary digits of n - 1.
    height = F.when(F.col("n") > 1, F.length(F.bin(F.col("n") - 1))).otherwise(0)
    heights = stored(counts.select("tree", height.alias("height")), "manifest-heights")
    highest = heights.agg(F.max("height")).first()[0] or 0
    nodes, bands = leaves, []
    for level in range(0, max(highest, 1), BAND):
        bucket = F.shiftright("place", BAND).alias("bucket")
        rows = nodes.groupBy("tree", bucket).agg(F.array_sort(F.collect_list(F.struct("place", "digest", "item"))).alias("nodes"))
        count = F.least(F.greatest(F.col("height") - level, F.lit(0)), F.lit(BAND))
        rows = rows.join(heights, "tree").select("tree", "bucket", "nodes", _levels(F.col("nodes.digest"), count).alias("levels"))
        bands.append(stored(rows, "manifest-nodes"))
        nodes = bands[-1].select(
            "tree", F.col("bucket").alias("place"), F.element_at("levels", -1)[0].alias("digest"), F.lit(None).cast("int").alias("item")
        )
    above = nodes.select("tree", F.col("place").alias("bucket"), F.col("digest").alias("root"), F.array().cast(PATH).alias("rest"))
    for rows in reversed(bands):
        inside = F.col("node.place") % (1 << BAND)
        path = F.concat(_siblings(inside.cast("int"), F.col("levels")).cast(PATH), F.col("rest"))
        paths = rows.join(above, ["tree", "bucket"]).select("tree", "levels", "root", "rest", F.explode("nodes").alias("node"))
        paths = paths.select("tree", "node.place", "node.item", "root", path.alias("path"))
        above = paths.select("tree", F.col("place").alias("bucket"), "root", F.col("path").alias("rest"))
    return paths.select("tree", "item", "root", "path")


def manifest(records: DataFrame, group: str, order: str, digest: str) -> DataFrame:
    """Adds ``subroot`` (of the record's group), ``root`` (of all) and ``path``, the siblings up to the root.

    Leaves ascend by ``order`` in each group, groups by their value, nulls first.  Two nodes that
    follow each other make one of the next level; a last node without a neighbour makes one alone,
    and its entry of the path has no ``sibling``.  Records equal in ``order`` are leaves of their own,
    by ``digest``.  No records, no rows.  Only a digest and the given columns travel, so give few.
    """
    named = [F.col(c).alias(n) for c, n in ((group, "_group"), (order, "_order"), (digest, "digest"))]
    slim = stored(records.select(*named, F.struct("*").alias("item")), "manifest-records")
    groups = with_position(slim.select("_group").distinct(), [], ["_group"], "tree").withColumnRenamed("_group", "_of")
    grouped = slim.join(groups, F.col("_group").eqNullSafe(F.col("_of"))).drop("_of", "_group")
    leaves = with_position(grouped, ["tree"], ["_order", "digest"], "place").withColumn("place", F.col("place") - 1)
    inner = stored(_grow(leaves.drop("_order")), "manifest-groups")
    subroots = inner.groupBy("tree").agg(F.first("root").alias("digest"))
    tops = subroots.select(F.lit(0).alias("tree"), (F.col("tree") - 1).alias("place"), "digest", F.col("tree").alias("item"))
    outer = _grow(stored(tops, "manifest-subroots"))
    whole = outer.select(F.col("item").alias("tree"), F.col("root").alias("_root"), F.col("path").alias("_path"))
    return inner.join(whole, "tree").select(
        "item.*", F.col("root").alias("subroot"), F.col("_root").alias("root"), F.concat("path", "_path").alias("path")
    )


def proof_digest(path: Column) -> Column:
    """One digest for all siblings of a path."""
    return joint_digest(F.array_join(path["sibling"], ""))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings lead to; only the recorded leaf leads to the manifest's."""

    def up(node: Column, step: Column) -> Column:
        other = F.coalesce(step["sibling"], F.lit(""))
        return F.when(step["before"], joint_digest(other, node)).otherwise(joint_digest(node, other))

    return F.aggregate(path, leaf, up)


def manifest_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in the manifest, and whether its proof tells a changed length from the recorded one.

    The check changes ``n_chars`` of about one document in seven before it folds the proof.
    """
    docs = documents(spark, root)
    fields = [F.col(c) for c in ("doc_id", "source", "lang")]
    changed = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0) & F.col("n_chars").isNotNull()
    records = docs.select(
        "doc_id",
        "lang",
        record_digest(*fields, F.col("n_chars"), F.col("text")).alias("leaf"),
        F.when(changed, record_digest(*fields, F.col("n_chars") + 1, F.col("text"))).alias("changed_leaf"),
    )
    proofs = manifest(records, "lang", "doc_id", "leaf")
    checked = proofs.withColumn("folded_root", folded(F.coalesce("changed_leaf", "leaf"), F.col("path")))
    return checked.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        proof_digest(F.col("path")).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
