"""Near-duplicate documents by SimHash fingerprints, matched through the binary Golay code.

A document's fingerprint has a bit set where over half of its shingle hashes have it set, so similar texts
differ in few bits.  To find fingerprints at most ``max_bits`` apart without comparing all pairs:

1. A fingerprint is cut into three segments.  With at most two differing bits, some segment is free of
   differences, and the next one (in a circle) has at most two.
2. The next segment is decoded with the perfect (23, 12) Golay code: every codeword within four bits of it
   gives a key.  Two words at most two bits apart always share such a codeword (the one nearest to a
   word between them).  A key joins the exact segment and the codeword's index: 33 or 34 bits.
3. Fingerprints that share a key are compared bit by bit.

Equal fingerprints are one node from the start, so thousands of exact copies cost nothing here.  A key with
more than ``CROWD`` fingerprints (a large family of near copies) is not compared pair by pair: its
members are grouped by the 65 points within one bit of each, since two fingerprints are at most two bits
apart exactly if they share such a point.  Both ways find every link.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from jobstar.llm.staging import staged
from jobstar.operators.components import connected_components

#: Fingerprints that may share a key before they are linked through points instead of pairs.
CROWD = 16
#: First bit and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial of the binary Golay code of length 23.
GOLAY = 0b110001110101


def simhash(text: bytes | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash of a UTF-8 text; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[shingle_words - 1:] if len(words) >= shingle_words else ends[-1:]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42)
                       for a, b in zip(starts.tolist(), last.tolist(), strict=False)], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """SimHash of a text column as a signed 64-bit number."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py(), shingle_words) for t in texts], pa.int64())

    return fingerprints(text.cast("binary"))


@cache
def golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the upper 12 bits, and per remainder the patterns of up to four bits that leave it."""
    def remainder(word: int) -> int:
        for shift in range(11, -1, -1):
            if word >> (shift + 11) & 1:
                word ^= GOLAY << shift
        return word

    upper = np.array([remainder(m << 11) for m in range(1 << 12)], np.int64)
    patterns = np.full((1 << 11, 6), -1, np.int64)
    used = np.zeros(1 << 11, int)
    for weight in range(5):
        for bits in combinations(range(23), weight):
            pattern = sum(1 << b for b in bits)
            r = upper[pattern >> 11] ^ (pattern & 0x7FF)
            patterns[r, used[r]] = pattern
            used[r] += 1
    return upper, patterns


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Indices of the Golay codewords within four bits of each 23-bit word: one or six, padded with -1."""
    upper, patterns = golay_tables()
    flips = patterns[upper[words >> 11] ^ (words & 0x7FF)]
    return np.where(flips < 0, -1, (words[:, None] ^ flips) >> 11)


@F.arrow_udf(ArrayType(LongType()))
def golay_keys(fingerprints: pa.Array) -> pa.Array:
    """Join keys of each fingerprint."""
    bits = fingerprints.to_numpy(zero_copy_only=False).view(np.uint64)
    parts = [((bits >> np.uint64(first)) & np.uint64((1 << width) - 1)).astype(np.int64) for first, width in SEGMENTS]
    keys = []
    for i, exact in enumerate(parts):
        near = nearby_codewords(parts[(i + 1) % 3])
        keys.append(np.where(near < 0, -1, (i << 34 | exact << 12)[:, None] | near))
    keys = np.concatenate(keys, axis=1)
    used = keys >= 0
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(used.sum(1))).astype(np.int32), keys[used])


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 2, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) that connect all distinct ``fp`` values at most ``max_bits`` (1 or 2) apart."""
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    keys = staged(fingerprints.select("fp", F.explode(golay_keys("fp")).alias("key")), "golay-keys")
    shared = staged(keys.join(keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "key"), "shared-keys")
    few = shared.where(F.col("n") <= crowd)
    pairs = (few.select("key", F.col("fp").alias("a")).join(few.select("key", F.col("fp").alias("b")), "key")
             .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
             .select("a", "b"))
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(64)])
    points = (shared.where(F.col("n") > crowd).select("fp").distinct()
              .select("fp", F.explode(F.transform(flips, lambda flip: F.col("fp").bitwiseXOR(flip))).alias("point")))
    if max_bits == 1:
        met = points.join(fingerprints.select(F.col("fp").alias("point")), "point").select("fp", F.col("point").alias("a"))
    else:
        first = points.groupBy("point").agg(F.min("fp").alias("a"), F.count("*").alias("n")).where("n > 1")
        met = points.join(first, "point").select("fp", "a")
    return pairs.union(met.where(F.col("a") != F.col("fp")).select("a", F.col("fp").alias("b"))).distinct()


def near_copies(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2, crowd: int = CROWD) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``documents`` (doc_id, text).

    ``fingerprint`` is 16 hex digits.  ``component_id`` is the smallest doc_id that can be reached over links
    between fingerprints at most ``max_bits`` apart.  A NULL or wordless text has fingerprint 0 and links like
    any other.  Repeated rows each give a row; a NULL doc_id is never a component_id unless no other exists.
    """
    prints = staged(documents.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fp")), "fingerprints")
    nodes = staged(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    links = staged(fingerprint_links(nodes, max_bits, crowd), "fingerprint-links")
    members = links.select(F.col("a").alias("group"), F.explode(F.array("a", "b")).alias("node"))
    labels = connected_components(members, members).withColumnRenamed("node", "fp")
    linked = nodes.join(labels, "fp")
    smallest = linked.groupBy("label").agg(F.min("first_id").alias("smallest_id"))
    components = nodes.join(linked.join(smallest, "label").select("fp", "smallest_id"), "fp", "left").select(
        "fp", F.coalesce("smallest_id", "first_id").alias("component_id"))
    return prints.join(components, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first_copies(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``documents`` with one document of each group of near copies: the one with the smallest doc_id.

    All columns stay.  A row without a doc_id cannot be named as a copy and stays; repeated rows count once.
    Different texts that share a doc_id are told apart by their fingerprints.
    """
    found = staged(near_copies(documents, shingle_words, max_bits), "near-copies")
    copies = found.where(F.col("doc_id") != F.col("component_id")).select("doc_id", "fingerprint").distinct()
    if found.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").isEmpty():
        return documents.join(copies, "doc_id", "left_anti").select(documents.columns)
    prints = documents.withColumn("_print", F.lower(F.lpad(F.hex(fingerprint(F.col("text"), shingle_words)), 16, "0")))
    kept = prints.join(copies.withColumnRenamed("fingerprint", "_print"), ["doc_id", "_print"], "left_anti")
    return kept.select(documents.columns).dropDuplicates(["doc_id", "text"])
