"""From raw documents to tokens for training: five stages over a table of documents.

Toxic documents are dropped, one document of every group of near duplicates stays, documents that hold
benchmark items are dropped, secrets are blanked out, and what is left is encoded. Every stage takes
(spark, docs, folder) and works on all that the one before it kept; `folder` holds the labels and the
benchmark. `run` writes each stage's result to the session's shared folder before the next one reads it,
so a lost executor never repeats earlier stages.

Null texts pass the filters unchanged and are encoded as empty ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashcube.llm import credentials, near_duplicates, piece_agenda, queries, string_tiling, toxicity
from crashcube.session import run_dir

TOXIC = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is below the limit."""
    scored = toxicity.with_scores(docs, queries.toxicity_model(spark, folder), "__toxicity")
    return scored.where(F.col("__toxicity") < TOXIC).drop("__toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of every class of near duplicates, the document with the least doc_id."""
    kept = near_duplicates.classes(docs).where("doc_id = class_id OR doc_id IS NULL").select("doc_id").distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi")


def drop_leaked_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return string_tiling.without_leaks(docs, queries.table(spark, folder, "benchmark"))


def blank_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with each secret replaced by the name of its kind."""
    @F.pandas_udf("string")
    def redacted(texts):
        return texts.where(texts.notna(), None).map(credentials.redact)

    blanked = docs.withColumn("text", redacted(F.col("text")))
    return blanked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else blanked


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The ids of every document, with an end id."""
    return piece_agenda.encoded(docs, queries.vocabulary("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaked_benchmark),
    ("secrets", blank_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in `folder`; returns the last one's rows."""
    docs, target = queries.table(spark, folder, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
