"""Toxicity by class-conditional Kneser-Ney models.

Two models, one of toxic and one of ordinary documents, spell texts symbol by symbol:
each gives the probability of the next character after the last few ones of its word.
The longest contexts count documents, shorter ones count the different characters that
come before (continuation counts).  An absolute discount is taken from every count and
handed to the distribution of both classes together, tilted to the class as far as the
next shorter context tells the classes apart.  So an expression too rare to tell them apart
is judged by its parts, and an unknown one by the longest part that is known.

Words end at white space and punctuation, so an insult counts in quotes and brackets too.  A
word's evidence is the sum of its symbols' log-ratios; in long runs without a break, as in
languages written without spaces, it is the highest sum over a stretch.  A
document's is the evidence of its words above a floor, divided by the number of symbols.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm.arrays import byte_chunks
from airledger.llm.storage import documents, stored
from airledger.sources.tables import read_table

# Symbols of the longest expressions: a context of five and the symbol after it.
ORDER = 6
# Runs without a break that have more symbols than this may hold several words.
LONG_WORD = 24
# White space, punctuation and signs, which end a word; by code point, the last entry stands for all later ones.
BREAKS = np.array([not chr(c).isalnum() and not unicodedata.category(chr(c)).startswith("M") for c in range(0x3040)] + [False])
MIX = np.uint64(0x9E3779B97F4A7C15)
STEPS = np.array([pow(0xD6E8FEB86659FD93, k, 1 << 64) for k in range(ORDER)], np.uint64)
TOXIC_FROM = 0.3


def _spread(symbols: np.ndarray) -> np.ndarray:
    h = (symbols.astype(np.uint64) + np.uint64(1)) * MIX
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def _back(values: np.ndarray, space: np.ndarray, at: np.ndarray, order: int) -> Iterator[np.ndarray]:
    """The value at each place, the one before and so on; before a word's start all are those of a break."""
    yield values[at]
    inside = np.ones(len(at), bool)
    for k in range(1, order):
        inside &= ~space[at - k]
        yield np.where(inside, values[at - k], values[0])


def _key(spread: Iterable[np.ndarray]) -> np.ndarray:
    """Hash of an expression, given its symbols from the last one back."""
    key = np.uint64(0)
    for x, step in zip(spread, STEPS):
        key = key + x * step
    return key


def _symbols(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yields (first row, end row, symbols, which are breaks, places of the texts' symbols, their rows) for runs of rows.

    Every text is preceded by line breaks, so that its first symbols have a context too.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    texts = pc.binary_join_element_wise(pa.scalar("\n" * (ORDER - 1), pa.large_string()), texts, pa.scalar("", pa.large_string()))
    lengths = pc.utf8_length(texts).to_numpy(zero_copy_only=False)
    for i, j, _, data in byte_chunks(texts):
        symbols = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        space = BREAKS[np.minimum(symbols, len(BREAKS) - 1)]
        symbols = np.where(space, np.uint32(32), symbols)
        own = np.ones(len(symbols), bool)
        starts = np.cumsum(lengths[i:j]) - lengths[i:j]
        for k in range(ORDER - 1):
            own[starts + k] = False
        yield i, j, symbols, space, np.flatnonzero(own), np.repeat(np.arange(j - i), lengths[i:j] - (ORDER - 1))


def _word_evidence(ratios: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sum over each word's symbols, or the highest sum over a stretch of a long one."""
    word = np.zeros(len(ratios), np.int64)
    word[starts[1:]] = 1
    word = np.cumsum(word)
    after = np.cumsum(ratios)
    after -= (after[starts] - ratios[starts])[word]
    # Each word lies lower than all before it, so that the running minimum starts anew.
    lower = word * (after.max() - after.min() + 1)
    least = np.minimum(np.minimum.accumulate(after - lower) + lower, 0)
    highest = np.maximum.reduceat(after - least, starts)
    return np.where(np.diff(starts, append=len(ratios)) > LONG_WORD, highest, np.add.reduceat(ratios, starts))


@dataclass
class ToxicityModel:
    """Log-ratios of the two models by order and hashed expression, sorted, and the evidence that scores 0.3."""

    tables: list[tuple[np.ndarray, np.ndarray]]
    pivot: float
    floor: float

    def _ratios(self, spread: np.ndarray, space: np.ndarray, at: np.ndarray) -> np.ndarray:
        out = np.zeros(len(at))
        left = np.arange(len(at))
        bits = 18
        for order in range(ORDER, 0, -1):
            keys, ratios = self.tables[order - 1]
            key = _key(_back(spread, space, at[left], order))
            # The top bits of a key lead to its place among the sorted keys.
            first = np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
            here = np.minimum(first[key >> np.uint64(64 - bits)], len(keys) - 1)
            ahead = np.flatnonzero((keys[here] < key) & (here < len(keys) - 1))
            while len(ahead):
                here[ahead] += 1
                ahead = ahead[here[ahead] < len(keys) - 1]
                ahead = ahead[keys[here[ahead]] < key[ahead]]
            found = keys[here] == key
            out[left[found]] = ratios[here[found]]
            left = left[~found]
            if not len(left):
                break
        return out

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Evidence of each lower-case text's words above the floor by symbol; 0 for empty texts."""
        out = np.zeros(len(texts))
        if not self.tables:
            return out
        for i, j, symbols, space, at, row in _symbols(texts):
            if not len(at):
                continue
            ratios = self._ratios(_spread(symbols), space, at)
            # A word ends with the break after it.
            starts = np.flatnonzero(space[at - 1])
            above = np.bincount(row[starts], np.maximum(_word_evidence(ratios, starts) - self.floor, 0), j - i)
            out[i:j] = above / np.maximum(np.bincount(row, minlength=j - i), 1)
        return out

    def score(self, evidence: np.ndarray) -> np.ndarray:
        """Evidence as a number from 0 to 1 that is 0.3 at the pivot."""
        return evidence / (evidence + self.pivot * (1 - TOXIC_FROM) / TOXIC_FROM)


def _document_counts(fitted: DataFrame) -> DataFrame:
    """Documents of each class that have an expression of the longest order: its symbols in ``head`` and ``tail``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch["toxic"].to_numpy(zero_copy_only=False).astype(np.int64)
            for i, j, symbols, space, at, row in _symbols(batch["text"]):
                if not len(at):
                    continue
                keys = _key(_back(_spread(symbols), space, at, ORDER))
                order = np.lexsort((row, keys))
                keys, rows = keys[order], row[order]
                new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])])
                _, first, group = np.unique(keys[new], return_index=True, return_inverse=True)
                toxic, every = np.bincount(group, label[i:j][rows[new]]).astype(np.int64), np.bincount(group)
                place = at[order[new][first]]
                s = [x.astype(np.int64) for x in _back(symbols, space, place, ORDER)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (s[5] << 42 | s[4] << 21 | s[3], s[2] << 42 | s[1] << 21 | s[0], toxic, every - toxic)],
                    ["head", "tail", "toxic", "ordinary"],
                )

    counts = fitted.select("text", "toxic").mapInArrow(count, "head long, tail long, toxic long, ordinary long")
    return counts.groupBy("head", "tail").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def _log_ratios(counts: pa.Table, discount: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """By order, hashed expressions and the log-likelihood of their last symbol after the others, toxic less ordinary."""
    head, tail, toxic, ordinary = (counts[c].to_numpy() for c in ("head", "tail", "toxic", "ordinary"))
    if not toxic.any() or not ordinary.any():
        return []
    low = (1 << 21) - 1
    # The last symbol comes first.
    spread = [_spread(x) for x in (tail & low, tail >> 21 & low, tail >> 42, head & low, head >> 21 & low, head >> 42)]
    levels = []
    for order in range(ORDER, 0, -1):
        key = _key(spread[:order])
        keys, first, group = np.unique(key, return_index=True, return_inverse=True)
        # Each row is an expression one symbol longer, except at the longest order.
        if order < ORDER:
            toxic, ordinary = toxic > 0, ordinary > 0
        toxic, ordinary = np.bincount(group, toxic), np.bincount(group, ordinary)
        spread = [x[first] for x in spread]
        context = sum((spread[k] * STEPS[k] for k in range(1, order)), np.zeros(len(keys), np.uint64))
        shorter = _key(spread[: max(order - 1, 1)])
        levels.append((keys, np.unique(context, return_inverse=True)[1], shorter, toxic, ordinary))
    tables, shared = [], None
    for keys, context, shorter, toxic, ordinary in reversed(levels):

        def smoothed(count: np.ndarray, taken: float, rest: np.ndarray) -> np.ndarray:
            total = np.bincount(context, count)[context]
            taken = np.minimum(count, taken)
            free = np.where(total > 0, np.bincount(context, taken)[context] / np.maximum(total, 1), 1)
            return (count - taken) / np.maximum(total, 1) + free * rest

        both = toxic + ordinary
        if shared is None:
            shared, tilt = both / both.sum(), np.zeros(len(keys))
        else:
            known = np.searchsorted(tables[-1][0], shorter)
            shared, tilt = smoothed(both, 0.75, shared[known]), tables[-1][1][known]

        def tilted(by: np.ndarray) -> np.ndarray:
            rest = shared * np.exp(by / 2)
            return rest * (np.bincount(context, shared) / np.bincount(context, rest))[context]

        ratio = np.log(smoothed(toxic, discount, tilted(tilt)) / smoothed(ordinary, discount, tilted(-tilt)))
        tables.append((keys, ratio))
    return tables


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 20_000,
    discount: float = 4.0,
    floor: float = 2.0,
) -> ToxicityModel:
    """Fits the models to labelled documents.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``.  At most
    ``max_labelled`` documents of each class are used, chosen by a hash of the id; all their
    expressions are kept.  Rows with a null id or label are left out.  Without toxic
    or without ordinary documents nothing tells the classes apart and every text scores 0.
    """
    usable = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = usable.where("toxic = 1").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled).unionByName(
        usable.where("toxic = 0").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    )
    fitted = stored(
        docs.select("doc_id", _lower("text").alias("text")).join(F.broadcast(sample), "doc_id").select("text", "toxic"), "toxicity-fit"
    )
    model = ToxicityModel(_log_ratios(_document_counts(fitted).toArrow(), discount), 1.0, floor)
    seen = fitted.select(_column(model, fitted.sparkSession, False)("text").alias("x"), "toxic").toArrow()
    model.pivot = _pivot(seen["x"].to_numpy(), seen["toxic"].to_numpy())
    return model


def _lower(text: Column | str) -> Column:
    return F.lower(F.make_valid_utf8(text))


def _pivot(evidence: np.ndarray, toxic: np.ndarray) -> float:
    """The evidence from which calling documents toxic has the best F1, halfway to the next lower one."""
    if not toxic.any():
        return 1.0
    order = np.argsort(-evidence, kind="stable")
    x, y = evidence[order], toxic[order]
    f1 = 2 * np.cumsum(y) / (np.arange(1, len(y) + 1) + y.sum())
    f1[:-1][x[1:] == x[:-1]] = 0
    f1[x <= 0] = 0
    best = int(f1.argmax())
    below = x[best + 1] if best + 1 < len(x) else 0.0
    return float(max((x[best] + below) / 2, 1e-9))


def _column(model: ToxicityModel, spark: SparkSession, scored: bool):
    shipped = spark.sparkContext.broadcast((model.tables, model.pivot, model.floor))

    @F.arrow_udf("double")
    def of_text(texts: pa.Array) -> pa.Array:
        here = ToxicityModel(*shipped.value)
        evidence = here.evidence(texts)
        return pa.array(here.score(evidence) if scored else evidence)

    return lambda text: of_text(_lower(text))


def toxicity(model: ToxicityModel, spark: SparkSession):
    """A column function from a text to its score; null and empty texts score 0."""
    return _column(model, spark, True)


def held_out(doc_id: Column | str) -> Column:
    """Whether labels of this document are kept back for measuring."""
    return F.crc32(F.coalesce(F.col(doc_id) if isinstance(doc_id, str) else doc_id, F.lit("")).cast("string")) % 4 == 2


def labels(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity labels that are not held out."""
    return read_table(spark, root, "labels").where(~held_out("doc_id"))


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows whose text scores below 0.3."""
    return docs.where(toxicity(model, docs.sparkSession)("text") < TOXIC_FROM)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document by models fitted to the labels that are not held out."""
    docs = documents(spark, root)
    score = toxicity(fit_toxicity(docs, labels(spark, root)), spark)
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM).cast("int")
    )
