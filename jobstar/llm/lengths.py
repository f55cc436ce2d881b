"""Exact token counts for every context limit, from a histogram of document lengths."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobstar.llm.tokens import encoder


def token_count(text: Column, tokenizer: str) -> Column:
    """Number of tokens of a text under a tokenizer file, 0 for NULL."""

    @F.arrow_udf("long")
    def counts(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(encoder(tokenizer).encode(texts.cast(pa.large_string()))[1]))

    return counts(text)


def length_histogram(documents: DataFrame, tokenizer: str) -> DataFrame:
    """A row for each length in tokens that some text of ``documents`` has, with totals for that length as context limit.

    Columns: n_tokens, the length; n_documents of that length; n_within and tokens_within, documents no longer than it and
    their tokens; share_within, the quantile that the length stands at; n_longer; truncated_tokens, what remains of
    all tokens if longer documents are cut at the length.  NULL and empty texts have length 0.

    The histogram has at most as many rows as the longest document has tokens, so its running sums are small.
    """
    histogram = (documents.select(token_count(F.col("text"), tokenizer).alias("n_tokens"))
                 .groupBy("n_tokens").agg(F.count("*").alias("n_documents")))
    longer = Window.orderBy(F.col("n_tokens").desc()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    tokens = F.col("n_tokens") * F.col("n_documents")
    sums = histogram.select(
        "n_tokens", "n_documents", F.coalesce(F.sum("n_documents").over(longer), F.lit(0)).alias("n_longer"),
        F.coalesce(F.sum(tokens).over(longer), F.lit(0)).alias("_tokens_longer"),
        F.sum("n_documents").over(everything).alias("_documents"), F.sum(tokens).over(everything).alias("_tokens"))
    within = F.col("_documents") - F.col("n_longer")
    return sums.select(
        "n_tokens", "n_documents", within.alias("n_within"), (F.col("_tokens") - F.col("_tokens_longer")).alias("tokens_within"),
        (within / F.col("_documents")).alias("share_within"), "n_longer",
        (F.col("_tokens") - F.col("_tokens_longer") + F.col("n_tokens") * F.col("n_longer")).alias("truncated_tokens"))
