"""Each corpus operator applied to a whole table, with production settings.

All functions take the session and the folder that holds the tables, and
return one row per document, page or found neighbour.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm import (
    benchmark_overlap,
    dataset_manifest,
    language_id,
    line_windows,
    near_copies,
    page_text,
    personal_data,
    phrase_mining,
    secret_scan,
    source_mix,
    token_shards,
    vector_links,
    vector_search,
)
from graphloom.llm.common import digest, table
from graphloom.state import output_base


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page and its number of code points."""
    texts = page_text.extract_text(table(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "n_repeated")


def _span_report(spans: Column, matched: Column, kinds: Sequence[str]) -> list[Column]:
    """Counts of the patterns' matches by kind, their digest, and all spans as text."""
    found = F.transform(matched, lambda s: s["kind"])
    counts = [(F.size(found) - F.size(F.array_remove(found, k))).cast("long").alias(f"n_{k}") for k in kinds]
    return [
        *counts,
        digest(personal_data.as_text(matched)).alias("base_sha256"),
        F.array_join(personal_data.as_text(spans), ",").alias("spans"),
    ]


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: matches by kind and all found spans."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.learn(docs))
    spans = F.col("personal")
    return found.select("doc_id", *_span_report(spans, F.filter(spans, lambda s: s["matched"]), personal_data.KINDS))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document into token shards and report what the files hold."""
    return write_and_read_tokens(spark, table(spark, folder, "documents"))


def write_and_read_tokens(spark: SparkSession, docs: DataFrame) -> DataFrame:
    path = f"{output_base(spark)}/token-shards/{uuid.uuid4().hex}"
    token_shards.write_shards(docs, path)
    return token_shards.read_shards(spark, path)


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-copy class of every document."""
    found = near_copies.near_copy_classes(table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = benchmark_overlap.find_overlap(docs, table(spark, folder, "benchmark"), keep_text=False)
    overlap = F.col("overlap")
    return found.select(
        "doc_id",
        overlap["n_words"].alias("n_words"),
        overlap["n_hit"].alias("n_hit"),
        F.size(overlap["items"]).cast("long").alias("n_items"),
        digest(overlap["items"]).alias("items_sha256"),
        benchmark_overlap.contaminated(overlap).alias("contaminated"),
    )


def line_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier three-line window holds."""
    return line_windows.drop_repeated_lines(table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: matches by kind and all found spans."""
    found = secret_scan.find_secrets(table(spark, folder, "documents"))
    spans, kinds = F.col("spans"), secret_scan.KINDS[:-1]
    return found.select("doc_id", *_span_report(spans, F.filter(spans, lambda s: s["kind"].isin(*kinds)), kinds))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document. A fifth of the documents, by a
    hash of their ids, is held out of training."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language_id.train(docs.where(~held_out))
    found = language_id.identify(docs.select("doc_id", "text"), model)
    return found.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = table(spark, folder, "embeddings")
    return vector_search.search(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    found = source_mix.mix(table(spark, folder, "documents"))
    return found.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def verified_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle manifest of the documents, checked against tampered copies: of a
    fifth of them, by a hash of their ids, the text is put in lower case."""
    docs = table(spark, folder, "documents")
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tampered = dataset_manifest.leaf_digest([*map(F.col, fields[:-1]), lower])
    chosen = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = dataset_manifest.manifest(docs.withColumn("tampered", F.when(chosen, tampered)), fields, carry=["tampered"])
    root = dataset_manifest.folded(F.coalesce("tampered", "leaf"), F.col("siblings"))
    return found.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        dataset_manifest.siblings_digest(F.col("siblings")).alias("proof_sha256"),
        root.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words hold together most firmly."""
    return phrase_mining.collocations(table(spark, folder, "documents"))


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copies among the vectors of each label; one of each class is kept."""
    found = vector_links.link_vectors(table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
