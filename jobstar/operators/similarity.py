"""Near-duplicate descriptions by MinHash locality-sensitive hashing, verified exactly.

Words are maximal runs of non-white-space characters, lower-cased; a text's
shingles are its runs of five consecutive words (a text of fewer words is
one shingle).  Similarity is the Jaccard index of two shingle sets.

Plan:

1. Each distinct description gets its shingle set as 64-bit hashes and a
   MinHash signature of ``bands * rows`` values.
2. Each signature band is hashed to a bucket; descriptions sharing a bucket
   in any band are candidates (with 20 bands of 5 rows, a pair of
   similarity 0.9 becomes a candidate with probability above 0.9999, one of
   0.7 with about 0.97).
3. Candidates are verified with the exact Jaccard index of their shingle
   hash sets; only pairs at or above ``threshold`` are reported, with that
   exact similarity.

Descriptions are identified by the SHA-256 of their text.  Reported pairs
are the output itself, so a set of n mutually similar texts yields its
n(n-1)/2 pairs; candidate pairs are de-duplicated across bands before the
verification join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SHINGLE_WORDS = 5

# Hashes that are mixed with all seeds at a time, so that a very long text needs no more memory than others.
HASHES_AT_ONCE = 4096


def words(text: Column) -> Column:
    """Lower-cased maximal runs of non-white-space characters."""
    return F.filter(F.split(F.lower(text), r"(?U)\s+"), lambda w: w != "")


def shingle_hashes(w: Column, size: int = SHINGLE_WORDS) -> Column:
    """Distinct 64-bit hashes of the runs of ``size`` words of a word array (fewer words: one shingle).

    Pass a column reference, not an expression, so the words are computed once per row.
    """
    runs = F.when(
        F.size(w) >= size,
        F.transform(F.sequence(F.lit(1), F.size(w) - size + 1),
                    lambda i: F.array_join(F.slice(w, i, size), " ")),
    ).otherwise(F.array(F.array_join(w, " ")))
    return F.array_distinct(F.transform(runs, lambda s: F.xxhash64(s)))


def minhash(hashes: Column, functions: int) -> Column:
    """MinHash signature: for each of ``functions`` seeded hashes, the minimum over the set.

    The seeded hash of ``h`` is ``xxhash64(h, seed)``; its last step is done for all seeds of a set together.
    """
    seeds = np.arange(functions, dtype=np.uint64)[:, None]

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def signatures(sets: pa.Array) -> pa.Array:
        def signature(found: pa.Scalar) -> np.ndarray:
            values = found.values.to_numpy(zero_copy_only=False).view(np.uint64)
            return np.min([_seeded(values[i:i + HASHES_AT_ONCE], seeds).min(axis=1)
                           for i in range(0, len(values), HASHES_AT_ONCE)], axis=0)
        return pa.array(map(signature, sets), pa.list_(pa.int64()))

    return signatures(F.transform(hashes, lambda h: F.xxhash64(h)))


def _seeded(hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """XXH64 of each seed, a 4-byte integer, continued from each hash: one row per seed."""
    mixed = (hashes + 0x27D4EB2F165667C9) ^ (seeds * 0x9E3779B185EBCA87)
    mixed = (mixed << 23 | mixed >> 41) * 0xC2B2AE3D27D4EB4F + 0x165667B19E3779F9
    mixed = (mixed ^ mixed >> 33) * 0xC2B2AE3D27D4EB4F
    mixed = (mixed ^ mixed >> 29) * 0x165667B19E3779F9
    return (mixed ^ mixed >> 32).view(np.int64)


def near_duplicates(texts: DataFrame, text_col: str = "job_description", bands: int = 20, rows: int = 5,
                    threshold: float = 0.7) -> DataFrame:
    """(a_sha256, b_sha256, similarity) for distinct texts with Jaccard similarity >= threshold."""
    docs = (texts.where(F.col(text_col).isNotNull()).select(text_col).distinct()
            .select(F.sha2(F.col(text_col), 256).alias("id"), words(F.col(text_col)).alias("_words"))
            .select("id", shingle_hashes(F.col("_words")).alias("sh"))
            .checkpoint(eager=True))
    signed = docs.select("id", minhash(F.col("sh"), bands * rows).alias("sig"))
    buckets = signed.select(
        "id", F.posexplode(F.array(*[F.xxhash64(F.slice(F.col("sig"), b * rows + 1, rows))
                                     for b in range(bands)])).alias("band", "bucket")).checkpoint(eager=True)
    a, b = buckets.alias("a"), buckets.alias("b")
    candidates = (a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.bucket") == F.col("b.bucket"))
                         & (F.col("a.id") < F.col("b.id")))
                  .select(F.col("a.id").alias("a_sha256"), F.col("b.id").alias("b_sha256")).distinct())
    sa = docs.select(F.col("id").alias("a_sha256"), F.col("sh").alias("sa"))
    sb = docs.select(F.col("id").alias("b_sha256"), F.col("sh").alias("sb"))
    scored = (candidates.join(sa, "a_sha256").join(sb, "b_sha256")
              .select("a_sha256", "b_sha256",
                      (F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb")))
                      .cast("double").alias("similarity")))
    return scored.where(F.col("similarity") >= threshold)
