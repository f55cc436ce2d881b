"""Choosing documents that resemble a target text collection, by importance resampling.

1. Words and word pairs of all documents and of the target are counted in hash buckets.  A bucket's gain is the logarithm of how much
   more common it is in the target.  The gains form one array of fixed size, and a document's weight is the mean gain over its words and pairs.
2. Gumbel noise from a seeded hash of the doc_id is added, so the highest scores are a weighted sample without replacement.
3. The lowest drawn score is found without sorting the table: a quantile sketch proposes a range of scores, exact counts above and
   inside it say whether the cutoff lies there (if not, the range is widened), and only the rows inside are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstar.llm.staging import running_total, staged

#: Hash buckets of words and word pairs.
BUCKETS = 10_000
#: A-Z in lower case; every ASCII character but letters and digits as a space.
FOLD = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())
#: Relative error of the quantile sketch is 1 / SKETCH.
SKETCH = 1000


def features(text: bytes | None) -> tuple[int, np.ndarray]:
    """Number of words of a UTF-8 text, and the bucket of each of its words and pairs of neighbouring words."""
    words = (text or b"").translate(FOLD).split()
    hashes = [*map(crc32, words), *map(crc32, map(b" ".join, zip(words, words[1:])))]
    return len(words), np.array(hashes, np.int64) % BUCKETS


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """Words and pairs of all texts in each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(features(text.as_py())[1], minlength=BUCKETS)
        used = total.nonzero()[0]
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, np.int64)
    for row in counted.collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of target to source frequency of each bucket, one count added to each, rounded down."""
    s_all, t_all = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all))) for s, t in zip(source.tolist(), target.tolist())], np.int64)


def noise(seed: int) -> Column:
    """1000 times a standard Gumbel number that depends on the doc_id and seed only; a NULL doc_id counts as empty text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def scored(documents: DataFrame, gains: np.ndarray, seed: int) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score) for every document."""
    @F.arrow_udf("struct<n_words:long,n_features:long,weight:long>")
    def weigh(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            n_words, buckets = features(text.as_py())
            rows.append({"n_words": n_words, "n_features": len(buckets), "weight": int(gains[buckets].sum()) // max(len(buckets), 1)})
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_features", pa.int64()), ("weight", pa.int64())]))

    return (documents.select("doc_id", weigh(F.col("text").cast("binary")).alias("w"))
            .select("doc_id", "w.*", (F.col("w.weight") + noise(seed)).alias("score")))


def cutoff(candidates: DataFrame, drawn: int, sketch: int = SKETCH) -> Column:
    """A condition that holds for the ``drawn`` first candidates by falling score, then doc_id."""
    total = candidates.count()
    if drawn >= total or drawn <= 0:
        return F.lit(drawn > 0)
    share, margin = 1 - drawn / total, 2 / sketch
    while True:
        low, high = candidates.agg(F.percentile_approx("score", [max(share - margin, 0.0), min(share + margin, 1.0)], sketch)).first()[0]
        if margin >= 1:
            low, high = candidates.agg(F.min("score"), F.max("score")).first()
        above, inside = candidates.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))).first()
        if above < drawn <= above + inside:
            break
        margin *= 4
    order = [(-F.col("score")).alias("fall"), F.col("doc_id").isNull().alias("no_id"), "doc_id"]
    bracket = candidates.where(F.col("score").between(low, high)).select(F.lit(0).alias("_all"), F.lit(1).alias("_one"), *order)
    last = running_total(bracket, "_all", ["fall", "no_id", "doc_id"], "_one", "before").where(F.col("before") == drawn - above - 1).first()
    if last.no_id:
        return F.col("score") >= -last.fall
    return (F.col("score") > -last.fall) | ((F.col("score") == -last.fall) & (F.col("doc_id") <= last.doc_id))


def resampled(documents: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for every document (doc_id, text), given the texts of ``target``.

    Of the documents with at least ``least_words`` words, ``percent`` in a hundred are drawn and ranked from 1 by falling score, ties by
    doc_id; the others' rank is NULL.  NULL and wordless texts weigh 0.  The same input and seed draw the same documents.
    """
    gains = bucket_gains(bucket_counts(documents), bucket_counts(target))
    rows = staged(scored(documents, gains, seed), "scores")
    candidates = rows.where(F.col("n_words") >= least_words)
    wanted = candidates.count() * percent // 100
    chosen = (F.col("n_words") >= least_words) & F.coalesce(cutoff(candidates, wanted), F.lit(False))
    drawn = rows.where(chosen).select("*", F.lit(0).alias("_all"), F.lit(1).alias("_one"), (-F.col("score")).alias("_fall"),
                                      F.col("doc_id").isNull().alias("_no_id"))
    ranked = running_total(drawn, "_all", ["_fall", "_no_id", "doc_id"], "_one", "before")
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, F.when(F.col("before") < wanted, F.col("before") + 1).cast("long").alias("rank")).union(
        rows.where(~chosen).select(*columns, F.lit(None).cast("long").alias("rank")))
