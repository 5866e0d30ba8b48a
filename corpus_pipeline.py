"""A training corpus from raw documents, in five stages.

Each stage takes what the one before it kept, as read back from Parquet:
documents without a language go, near-copies shrink to one document, documents
that hold benchmark items go, sources are mixed by weight, and what is left
is written as token files. All stages but the last return documents with all
their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm import benchmark_overlap, language_id, near_copies, source_mix
from graphloom.llm.common import fresh, table
from graphloom.llm.queries import write_and_read_tokens
from graphloom.state import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled ones have taught. A text
    without letters has none."""
    into = fresh(docs, "language")
    found = language_id.identify(docs, language_id.train(docs), into=into)
    return found.where(F.col(into)["lang"] != language_id.UNKNOWN).drop(into)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each class of near-copies."""
    return near_copies.drop_near_copies(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which benchmark items cover less than a twentieth."""
    into = fresh(docs, "overlap")
    found = benchmark_overlap.find_overlap(docs, table(spark, folder, "benchmark"), into=into)
    return found.where(~benchmark_overlap.contaminated(F.col(into))).drop(into)


def mix_by_weight(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    return source_mix.apply_mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of the documents, and per document where its tokens stand."""
    return write_and_read_tokens(spark, docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", keep_one_of_near_copies),
    ("benchmark", drop_benchmark_copies),
    ("mix", mix_by_weight),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, from the table ``documents`` to the token files."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, folder), "corpus-pipeline", name)
    return docs
