"""From raw documents to encoded training text.

Each stage takes the documents its predecessor kept and returns documents again; the
last one returns their encoding.  Every stage's result is written before the next reads it.
Rows are kept whole: repeated rows count each time, and no documents give none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm import mixing, personal_data, pieces, simhash, toxicity
from airledger.llm.storage import documents, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity models, fitted to the labels, let pass; null and empty texts pass."""
    return toxicity.without_toxic(docs, toxicity.fit_toxicity(documents(spark, sf_dir), toxicity.labels(spark, sf_dir)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose 3-word SimHash fingerprints are linked by 3 or fewer bits.

    All texts without words, null or not, are one group.
    """
    return simhash.without_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind; null texts stay null."""
    return personal_data.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources, a missing one included, reach their target weights.

    Texts without words add nothing to a source and are left out.
    """
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every document of the mixture; null for a null text."""
    return pieces.encode_documents(docs, pieces.read_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents under ``sf_dir`` after all stages."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
