"""Jobs over a folder of tables, one for each operator of this package, with its production settings.

Each takes the session and the folder that holds `documents`, `labels`, `benchmark` and `embeddings`.
Vocabulary files are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashcube.llm import (credentials, filter_audit, kmeans_tree, length_histogram, main_text, near_duplicates, packed_ids,
                           piece_agenda, quality_rules, string_tiling, toxicity)
from crashcube.session import run_dir


def vocabulary(name: str) -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(parts: int, part: int) -> Column:
    """Whether a document's label is kept from fitting, to measure the model on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    labels = table(spark, folder, "labels").where(~held_out(4, 2)).select("doc_id", F.col("toxic").alias("label"))
    return toxicity.fit(table(spark, folder, "documents"), labels)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a score of 0.3 or more counts as toxic."""
    scored = toxicity.score(table(spark, folder, "documents"), toxicity_model(spark, folder))
    return scored.select("doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by the fitted rules; a score of 0.5 or more counts as good."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").where(~held_out(3, 1)).select("doc_id", F.col("quality").alias("label"))
    scored = quality_rules.with_scores(documents, quality_rules.fit(documents, labels))
    return scored.select("doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of those that show themselves, and all spans."""
    found = credentials.scan(table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, ("assign", "access", "hex")), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or in reordered pieces, one row for each such pair."""
    return string_tiling.leaked_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def packed_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents, write their ids in fixed-width files and read those back."""
    documents, definition = table(spark, folder, "documents"), vocabulary("word_bpe_49k.json").decode()
    encoded, target = packed_ids.encoded(documents, definition, end_id=2), run_dir(spark, "packed-ids")
    files = packed_ids.write(encoded, documents, target, packed_ids.width_for(definition))
    return packed_ids.read(spark, target, files)


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents with a SentencePiece vocabulary and decode them again."""
    return piece_agenda.digests(table(spark, folder, "documents"), vocabulary("piece_bpe_32k.model"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one."""
    return kmeans_tree.nearest(table(spark, folder, "embeddings"), every=20, count=20)


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of document lengths in tokens, with the sums that answer every context limit."""
    counted = length_histogram.lengths(table(spark, folder, "documents"), vocabulary("byte_bpe_50k.tiktoken"))
    return length_histogram.histogram(counted)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates that every document belongs to."""
    return near_duplicates.classes(table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extracted(table(spark, folder, "pages"))


#: What each filter rejects: few words, much repetition, many capitals, symbols of markup or spam.
FILTERS = {
    "A": "words < 50",
    "B": "100 * distinct_words < 65 * words",
    "C": "100 * capitals > 5 * code_points",
    "D": "symbols > 0",
}


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What those filters, and E for copies of other texts, remove from each source in every order."""
    failed = filter_audit.failures(table(spark, folder, "documents"), table(spark, folder, "labels"), FILTERS, "source")
    return filter_audit.orders(failed, "".join(FILTERS) + "E")
