"""A document's quality from the chances that its lines are good.

A linear-chain conditional random field sees each line together with the lines beside it and
gives its chance of being good by forward and backward sums.  The chances, weighted by the
length of their lines, make the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm.storage import documents, stored
from airledger.sources.tables import read_table

MARKS = "#*$%&|<>=~^_\\{}[]"
LOOKS = 11


def look(line: str) -> tuple[float, ...]:
    """What a line with words looks like by itself."""
    words = line.split()
    n = len(words) or 1
    return (
        1.0,
        min(sum(map(line.count, MARKS)) / n, 1.0),
        min(line.count("!") / n, 1.0),
        float(line.isupper()),
        1.0 - len(set(words)) / n if words else 0.0,
        sum(map(eq, words, words[1:])) / n,
        float(n < 4),
        float(line.rstrip()[-1:] in (".", "!", "?", ":", '"')),
        min(sum(map(line.count, "0123456789")) / len(line), 1.0),
        min(len(line) / n / 20, 1.0),
        min(n / 100, 1.0),
    )


def lines_of(text: str | None) -> tuple[list[tuple[float, ...]], list[int]]:
    """Looks and lengths of a text's lines that have more than white space."""
    lines = [x for x in (text or "").split("\n") if x and not x.isspace()]
    return [look(x) for x in lines], [len(x) for x in lines]


def beside(looks: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Every line's looks, then those of the line before and after it in the same text, zeros if there is none."""
    text = np.repeat(np.arange(len(counts)), counts)
    before, after = np.zeros_like(looks), np.zeros_like(looks)
    same = (text[1:] == text[:-1])[:, None]
    before[1:], after[:-1] = looks[:-1] * same, looks[1:] * same
    return np.hstack([looks, before, after])


@dataclass
class Chain:
    """Weights of a good line's features and of label pairs, and how the mean chance becomes a score."""

    weights: np.ndarray
    pairs: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def score(self, mean: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * mean + self.shift, -50, 50)))


def _times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    product = np.einsum("ijn,jkn->ikn", a, b)
    return product / product.max((0, 1))


def chances(chain: Chain, features: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's chance of being good, and of each pair of labels with the line before it.

    A line's matrix leads from the label before to its own; a first line's has equal rows, which
    forgets all that came before.  So products over ever longer stretches, doubled until they
    are as long as the longest text, give the sums of all texts at once.
    """
    n = len(features)
    first = (np.cumsum(counts) - counts)[counts > 0]
    rate = np.exp(np.clip(features @ chain.weights, -50, 50))
    step = np.exp(chain.pairs)[:, :, None] * np.stack([np.ones(n), rate])[None]
    step[:, :, first] = np.stack([np.ones(n), rate])[None, :, first]
    step /= step.max((0, 1))
    ahead, behind, width = step, step, 1
    while width < counts.max(initial=0):
        ahead = np.concatenate([ahead[..., :width], _times(ahead[..., :-width], ahead[..., width:])], 2)
        behind = np.concatenate([_times(behind[..., :-width], behind[..., width:]), behind[..., -width:]], 2)
        width *= 2
    forward = ahead.sum(0)
    backward = np.ones((2, n))
    backward[:, :-1] = behind.sum(1)[:, 1:]
    both = forward * backward
    joint = np.zeros((2, 2, n))
    joint[..., 1:] = forward[:, None, :-1] * step[..., 1:] * backward[None, :, 1:]
    joint[..., first] = 0
    joint /= np.maximum(joint.sum((0, 1)), 1e-300)
    return both[1] / both.sum(0), joint


def mean_chance(chance: np.ndarray, sizes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The chances of each text's lines, weighted by their lengths; 0 for a text without lines."""
    text = np.repeat(np.arange(len(counts)), counts)
    return np.bincount(text, chance * sizes, len(counts)) / np.maximum(np.bincount(text, sizes, len(counts)), 1)


def fit_chain(looks: np.ndarray, sizes: np.ndarray, counts: np.ndarray, good: np.ndarray, rounds: int = 150) -> Chain:
    """Fits the chain to texts whose lines all have their text's label, then the score to the texts' mean chances."""
    features, labels = beside(looks, counts), np.repeat(good, counts).astype(int)
    linked = np.ones(len(labels), bool)
    linked[(np.cumsum(counts) - counts)[counts > 0]] = False
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[np.flatnonzero(linked) - 1], labels[linked]), 1)
    chain = Chain(np.zeros(features.shape[1]), np.zeros((2, 2)))
    speed = [np.zeros_like(chain.weights), np.zeros((2, 2))]
    for _ in range(rounds):
        chance, joint = chances(chain, features, counts)
        slopes = [features.T @ (labels - chance), seen - joint.sum(2)]
        for value, v, slope in zip((chain.weights, chain.pairs), speed, slopes):
            v *= 0.9
            v += slope / len(labels) - 1e-4 * value
            value += v
    mean = mean_chance(chances(chain, features, counts)[0], sizes, counts)
    given = np.stack([mean, np.ones(len(mean))], 1)
    line = np.zeros(2)
    for _ in range(50):  # Newton's steps of a logistic regression with a light penalty
        p = 1 / (1 + np.exp(-np.clip(given @ line, -50, 50)))
        bend = (given * (p * (1 - p))[:, None]).T @ given + 0.1 * np.eye(2)
        line += np.linalg.solve(bend, given.T @ (good - p) - 0.1 * line)
    chain.slope, chain.shift = map(float, line)
    return chain


def fit_quality_classifier(docs: DataFrame, labels: DataFrame, max_labelled: int = 2000) -> Chain:
    """Fits the classifier to at most ``max_labelled`` documents of each label, chosen by a hash of the id.

    ``labels`` has ``doc_id`` and ``quality`` (1: good); a repeated id counts once, with its lowest label.
    With documents of one label only, or none, every score is the same.
    """
    usable = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    some = [usable.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled) for q in (0, 1)]

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [lines_of(t.as_py()) for t in batch["text"]]
            looks = pa.array([np.ravel(x[0]) for x in lines], pa.list_(pa.float64()))
            sizes = pa.array([x[1] for x in lines], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([looks, sizes, batch["quality"].cast("int32")], ["looks", "sizes", "quality"])

    chosen = docs.select("doc_id", "text").join(F.broadcast(some[0].unionByName(some[1])), "doc_id").select("text", "quality")
    table = stored(chosen.mapInArrow(take, "looks array<double>, sizes array<long>, quality int"), "classifier-fit").toArrow()
    good = table["quality"].to_numpy().astype(bool)
    if not len(good) or good.all() or not good.any():
        return Chain(np.zeros(3 * LOOKS), np.zeros((2, 2)), 0.0, 1.0 if len(good) and good.all() else -1.0 if len(good) else 0.0)
    sizes = table["sizes"].combine_chunks()
    looks = table["looks"].combine_chunks().flatten().to_numpy().reshape(-1, LOOKS)
    return fit_chain(looks, sizes.flatten().to_numpy(), sizes.value_lengths().to_numpy().astype(np.int64), good)


def quality_score(chain: Chain):
    """A column function from a text to its score, 0 to 1; a null, empty or blank text has no good line."""
    fields = astuple(chain)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        looks, sizes, counts = [], [], []
        for text in texts:
            here, lengths = lines_of(text.as_py())
            looks += here
            sizes += lengths
            counts.append(len(here))
        model, n = Chain(*fields), np.array(counts, np.int64)
        features = beside(np.array(looks, float).reshape(-1, LOOKS), n)
        return pa.array(model.score(mean_chance(chances(model, features, n)[0], np.array(sizes, float), n)))

    return score


def held_out_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score and whether it is good, with a third of the labels held out of the fit."""
    docs = documents(spark, root)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    score = quality_score(fit_quality_classifier(docs, read_table(spark, root, "labels").where(~held_out)))
    scored = docs.select("doc_id", held_out.alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
