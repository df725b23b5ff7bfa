"""Document quality by labelling lines with a conditional random field.

Every line of a text is content or boilerplate.  A linear-chain conditional random field
weighs what a line looks like against the labels of its neighbours; Viterbi decoding finds
the most likely labelling of a document, and the share of its words in content lines
decides whether it is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm.storage import documents, stored
from airledger.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\r\v\f"
FEATURES = 9


def line_features(line: str, seen: set[str]) -> list[float]:
    """What a line with words looks like; ``seen`` holds the earlier lines of its text."""
    words = line.split() or [line]
    n = len(words)
    symbols = sum(map(line.count, SYMBOLS))
    return [
        1.0,
        min(symbols / n, 1.0),
        min(line.count("!!") / n, 1.0),
        float(line.isupper() and len(line) > 3),
        1.0 - len(set(words)) / n if n > 3 else 0.0,
        float(n < 4),
        float(line.rstrip()[-1:] in (".", "!", "?", ":")),
        min(sum(map(line.count, "0123456789")) / len(line), 1.0),
        float(line in seen),
    ]


@dataclass
class LineModel:
    """Weights of a content line's features, weights of label pairs, and the content share that keeps a document."""

    weights: np.ndarray
    pairs: np.ndarray
    share: float = 0.5


def _steps(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """For line 0, 1, ... the documents that have such a line."""
    order = np.argsort(-lengths, kind="stable")
    counts = np.searchsorted(-lengths[order], -np.arange(int(lengths.max(initial=0))), "left")
    for n in counts:
        yield order[:n]


def content_lines(model: LineModel, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Viterbi labels (True: content) of the lines of several documents, laid out one after the other."""
    score = features @ model.weights
    first = np.cumsum(lengths) - lengths
    best = np.zeros((len(lengths), 2))
    back = np.zeros((len(score), 2), np.int8)
    for t, docs in enumerate(_steps(lengths)):
        if t:
            ways = best[docs][:, :, None] + model.pairs
            back[first[docs] + t] = ways.argmax(1)
            best[docs] = ways.max(1)
        best[docs, 1] += score[first[docs] + t]
    labels = np.zeros(len(score), bool)
    state = best.argmax(1)
    for t, docs in reversed(list(enumerate(_steps(lengths)))):
        at = first[docs] + t
        labels[at] = state[docs]
        state[docs] = back[at, state[docs]]
    return labels


def fit_lines(features: np.ndarray, lengths: np.ndarray, labels: np.ndarray, rounds: int = 150) -> LineModel:
    """Maximises the likelihood of the given labels by gradient ascent with forward-backward sums."""
    model = LineModel(np.zeros(features.shape[1]), np.zeros((2, 2)))
    if not len(labels):
        return model
    first = np.cumsum(lengths) - lengths
    y = labels.astype(np.int64)
    linked = np.ones(len(y), bool)
    linked[first[lengths > 0]] = False
    seen_pairs = np.zeros((2, 2))
    np.add.at(seen_pairs, (y[np.flatnonzero(linked) - 1], y[linked]), 1)
    steps = list(_steps(lengths))
    speed = [np.zeros_like(model.weights), np.zeros((2, 2))]
    for _ in range(rounds):
        emit = np.stack([np.zeros(len(y)), features @ model.weights], 1)
        ahead, behind = np.zeros((len(y), 2)), np.zeros((len(y), 2))
        for t, docs in enumerate(steps):
            at = first[docs] + t
            ahead[at] = emit[at] + (np.logaddexp.reduce(ahead[at - 1][:, :, None] + model.pairs, 1) if t else 0)
        for t in range(len(steps) - 2, -1, -1):
            at = first[steps[t + 1]] + t
            behind[at] = np.logaddexp.reduce(model.pairs + (emit[at + 1] + behind[at + 1])[:, None, :], 2)
        both = ahead + behind
        total = np.logaddexp.reduce(both, 1)
        expected = np.exp(both[:, 1] - total)
        i = np.flatnonzero(linked)
        joint = np.exp(
            ahead[i - 1][:, :, None] + model.pairs + (emit[i] + behind[i])[:, None, :] - total[i][:, None, None]
        ).sum(0)
        slopes = [features.T @ (y - expected) / len(y) - 1e-4 * model.weights, (seen_pairs - joint) / len(y) - 1e-4 * model.pairs]
        for value, v, g in zip((model.weights, model.pairs), speed, slopes):
            v *= 0.9
            v += g
            value += v
    return model


def _lines(text: str) -> tuple[list[list[float]], list[int], int]:
    """Features and word counts of the lines that have words, and how many of them repeat an earlier one."""
    features, words, repeated, seen = [], [], 0, set()
    for line in text.split("\n"):
        n = len(line.encode().split())
        if n:
            features.append(line_features(line, seen))
            words.append(n)
            repeated += line in seen
            seen.add(line)
    return features, words, repeated


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice in the text."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    w = np.fromiter((numbers.setdefault(x, len(numbers)) for x in words), np.int64, len(words))
    pairs = w[:-1] * len(numbers) + w[1:]
    if len(numbers) > 2_000_000:
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, group, count = np.unique(pairs[:-1] * len(numbers) + w[2:], return_inverse=True, return_counts=True)
    twice = count[group] > 1
    inside = np.zeros(len(words), bool)
    for i in range(3):
        inside[i : len(words) - 2 + i] |= twice
    return int(inside.sum())


RESULT = (
    "struct<n_words:long,word_chars:long,n_symbols:long,n_dup_lines:long,n_repeat_words:long,"
    "base_failed:boolean,content_share:double,kept:boolean>"
)


def quality(model: LineModel):
    """A column function from a text to its counts, content share and verdict.

    A text of fewer than 50 words, or with more than half of them in repeated three-word
    windows, fails before the model is asked.  A null text has no words.  Every row is judged by
    itself, so repeated rows get the same verdict and an empty table gives an empty one.
    """
    fields = astuple(model)

    @F.arrow_udf(RESULT)
    def judge(texts: pa.Array) -> pa.Array:
        counts, features, words, lengths = [], [], [], []
        for text in texts:
            text = text.as_py() or ""
            f, w, repeated = _lines(text)
            parts = text.encode().split()
            features += f
            words += w
            lengths.append(len(w))
            counts.append(
                (
                    len(parts),
                    len(text) - sum(map(text.count, SPACES)),
                    sum(map(text.count, SYMBOLS)),
                    repeated,
                    repeated_words(parts),
                )
            )
        here, n = LineModel(*fields), np.array(lengths, np.int64)
        table = np.array(counts, np.int64).reshape(-1, 5)
        content = content_lines(here, np.array(features, float).reshape(-1, FEATURES), n)
        inside = np.bincount(np.repeat(np.arange(len(n)), n), content * np.array(words, float), len(n))
        share = inside / np.maximum(table[:, 0], 1)
        failed = (table[:, 0] < 50) | (100 * table[:, 4] > 50 * table[:, 0])
        columns = [*table.T, failed, share, ~failed & (share >= here.share)]
        return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], [x.split(":")[0] for x in RESULT[7:-1].split(",")])

    return judge


def fit_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 4000) -> LineModel:
    """Fits the line model to at most ``max_labelled`` documents of each label, chosen by a hash of the id.

    ``labels`` has ``doc_id`` and ``quality`` (1: good).  Lines take the label of their document;
    the content share that keeps a document is the one that tells the two labels apart best.
    """
    usable = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    some = [usable.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled) for q in (0, 1)]

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [_lines(t.as_py() or "") for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([np.ravel(x[0]) for x in lines], pa.list_(pa.float64())), pa.array([x[1] for x in lines], pa.list_(pa.int64())), batch["quality"].cast("int32")],
                ["features", "words", "quality"],
            )

    fitted = docs.select("doc_id", "text").join(F.broadcast(some[0].unionByName(some[1])), "doc_id")
    rows = stored(fitted.select("text", "quality").mapInArrow(look, "features array<double>, words array<long>, quality int"), "quality-fit")
    rows = [r for r in rows.toArrow().to_pylist() if r["words"]]
    lengths = np.array([len(r["words"]) for r in rows], np.int64)
    good = np.array([r["quality"] for r in rows], bool)
    if good.all() or not good.any():
        return LineModel(np.eye(FEATURES)[0], np.zeros((2, 2)), 0.0)
    features = np.concatenate([r["features"] for r in rows]).reshape(-1, FEATURES)
    model = fit_lines(features, lengths, np.repeat(good, lengths))
    words = np.concatenate([r["words"] for r in rows])
    document = np.repeat(np.arange(len(rows)), lengths)
    share = np.bincount(document, words * content_lines(model, features, lengths)) / np.bincount(document, words)
    limits = np.linspace(0.05, 0.95, 19)
    model.share = float(max(limits, key=lambda s: ((share >= s)[good].mean() + (share < s)[~good].mean(), -abs(s - 0.5))))
    return model


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    docs = documents(spark, root)
    judge = quality(fit_quality(docs, read_table(spark, root, "labels")))
    return docs.select("doc_id", judge("text").alias("q")).select("doc_id", "q.*")
