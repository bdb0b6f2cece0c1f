"""Exact token counts of a corpus for every context limit, from one histogram of document lengths.

Documents are encoded once and counted by length. There are far fewer lengths than documents, and
sums over all lengths from one upwards answer what a context limit keeps, cuts and wastes, without
another pass over the texts.

Null and empty texts have 0 tokens and count as documents. Special tokens' names in a text are ordinary text.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: How byte-level BPE vocabularies of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of white space that the library's matcher would overflow its stack on, if they were much longer.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}+")


@lru_cache(maxsize=2)
def encoding_of(ranks: bytes, split: str) -> tiktoken.Encoding:
    tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    return tiktoken.Encoding("ranks", pat_str=split, mergeable_ranks=tokens, special_tokens={})


def count_tokens(text: str, encoding: tiktoken.Encoding, unsplit: tiktoken.Encoding) -> int:
    """Tokens of a whole text. Such a split makes a run of white space one part, but for its last character before a word."""
    total = at = 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        total += len(encoding.encode_ordinary(text[at : run.start()])) + len(unsplit.encode_ordinary(text[run.start() : end]))
        at = end
    return total + len(encoding.encode_ordinary(text[at:]))


def lengths(documents: DataFrame, ranks: bytes, split: str = SPLIT) -> DataFrame:
    """One row (doc_id, n_tokens) per document; `ranks` is the content of a rank file (base64 token, rank).

    `split` ends as the default one does.
    """
    if not split.endswith(r"|\s+(?!\S)|\s+"):
        raise ValueError("the split has to take white space last")
    sent = documents.sparkSession.sparkContext.broadcast((ranks, split))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, unsplit = encoding_of(*sent.value), encoding_of(sent.value[0], r"[\s\S]+")
        for batch in batches:
            counts = [count_tokens(t.as_py() or "", encoding, unsplit) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, n_tokens long")


def histogram(counted: DataFrame) -> DataFrame:
    """One row per distinct length of `counted` (n_tokens), with sums that answer every context limit.

    documents: of exactly this length. documents_from: of this length or more. tokens_below: held by all
    shorter documents. truncated_tokens: what is left of the corpus if each document is cut to this length.
    quantile: share of documents that are no longer than this.
    """
    counts = counted.groupBy("n_tokens").agg(F.count("*").alias("documents"))
    # The windows below run over one row per distinct length, not over documents.
    upward = Window.orderBy("n_tokens")
    below = F.sum(F.col("documents") * F.col("n_tokens")).over(upward.rowsBetween(Window.unboundedPreceding, -1))
    longer = F.sum("documents").over(Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, 0))
    sums = counts.withColumn("documents_from", longer).withColumn("tokens_below", F.coalesce(below, F.lit(0)))
    every = F.max("documents_from").over(Window.partitionBy())
    return sums.select(
        "n_tokens", "documents", "documents_from", "tokens_below",
        (F.col("tokens_below") + F.col("n_tokens") * F.col("documents_from")).alias("truncated_tokens"),
        ((every - F.col("documents_from") + F.col("documents")) / every).alias("quantile"))


def at_limits(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """For each context limit: documents longer than it, tokens kept if cut to it, and tokens lost."""
    size, count = F.col("n_tokens"), F.col("documents")

    def of(limit: int) -> Column:
        return F.struct(F.lit(limit).cast("long").alias("context_limit"),
                        F.coalesce(F.sum(F.when(size > limit, count)), F.lit(0)).alias("documents_cut"),
                        F.coalesce(F.sum(F.least(size, F.lit(limit)) * count), F.lit(0)).alias("tokens_kept"),
                        F.coalesce(F.sum(F.greatest(size - limit, F.lit(0)) * count), F.lit(0)).alias("tokens_lost"))

    return histogram.agg(F.array(*map(of, limits)).alias("all")).select(F.inline("all"))
