"""Documents whose sets of word shingles are alike: an exact Jaccard join on token-combination prefixes.

A token is the hash of a shingle.  All documents order tokens alike, rare ones first, so two sets that overlap enough share tokens in
short prefixes of that order.  A prefix longer by g tokens shares at least 1 + g of them.  Frequent tokens fall into g classes by
their hash; by pigeonhole, two such sets share a rare token or two frequent tokens of one class.  So rare tokens are keys by
themselves and frequent ones only in pairs, which fewer documents have in common.  g grows with the size of the set, so that a
class holds few tokens of a prefix and the pairs stay in proportion to the text.

Sets that share a key are compared by size and by bit sketches whose differences never exceed the sets' own, then by the whole sets.
A large family of near copies shares its keys.  Its members are first compared with one member per key, the one with the most frequent
tokens.  Further pairs are only needed where a key still joins different components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstar.llm.staging import staged
from jobstar.operators.components import connected_components

#: Token hashes are counted in so many buckets.
COUNTERS = 1 << 18
#: Columns of a set's sketch, 64 bits each.
BITS = ("bits0", "bits1", "bits2", "bits3")
#: Frequent tokens of a prefix that one class should hold at most.
CLASS_TOKENS = 8
#: Rounds in which each key's members are compared with one of them, before all pairs that are left.
PIVOT_ROUNDS = 2
#: Sets that may share a key before they are compared with one of them first.
CROWD = 4
#: Documents whose ids may be sent to every task (16 bytes each).
SENT_ROWS = 1_000_000
#: Bits of a set's number in this table.
NODE_BITS = 54
#: Members of a key that one task compares with all others.
BLOCK = 1000
#: Odd multipliers that join word hashes, by place in the shingle.
PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)


def tokens(text: bytes | None, shingle_words: int) -> np.ndarray:
    """Sorted distinct shingle hashes of a UTF-8 text; a text with fewer words is one shingle."""
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(shingle_words, len(words))
    count = len(words) - width + 1
    return np.unique(sum(hashes[i:i + count] * PLACES[i] for i in range(width)))


def classes(band: int, percent: int) -> int:
    """Classes of frequent tokens for sets of 2 ** band tokens and up to twice as many."""
    return max(1, (2 << band) * (100 - percent) // (100 * CLASS_TOKENS))


def prefix_keys(found: np.ndarray, counts: np.ndarray, limit: int, percent: int) -> tuple[np.ndarray, int]:
    """Keys of a set, and how many rare tokens its prefix has.

    Two sets meet in the size band of the larger one, so a set near its band's end also has the next band's keys.  Different
    sets this alike have over 100 / (100 - percent) - 1 tokens; smaller ones need no keys.
    """
    size = len(found)
    if size * (100 - percent) < percent:
        return np.zeros(0, np.uint64), 0
    load = counts[(found % np.uint64(COUNTERS)).astype(np.int64)]
    order = np.lexsort((found, load))
    spare = size - -(-size * percent // 100)
    band = size.bit_length() - 1
    keys = []
    for b in (band, band + 1) if size * 100 >= percent * (2 << band) else (band,):
        groups = classes(b, percent)
        prefix = order[:spare + 1 + groups]
        rare = found[prefix[load[prefix] <= limit]]
        frequent = found[prefix[load[prefix] > limit]]
        keys.append(rare)
        group = (frequent >> np.uint64(40)) % np.uint64(groups)
        for g in np.unique(group):
            members = np.sort(frequent[group == g])
            i, j = np.triu_indices(len(members), 1)
            keys.append((members[i] * PLACES[3]) ^ (members[j] * PLACES[4]) + np.uint64(b))
    return np.unique(np.concatenate(keys)), len(rare)


def sketch(found: np.ndarray, bits: int) -> np.ndarray:
    """Parity of the tokens in each of so many bits, 64 to a number."""
    odd = np.bincount((found >> np.uint64(20)).astype(np.int64) % bits, minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def token_counts(documents: DataFrame, shingle_words: int) -> np.ndarray:
    """Number of sets with a token in each counter, over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount((tokens(text.as_py(), shingle_words) % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        used = total.nonzero()[0]
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["counter", "n"])

    found = (documents.select(F.col("text").cast("binary")).mapInArrow(count, "counter long, n long")
             .groupBy("counter").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(COUNTERS, np.int64)
    counts[found["counter"].to_numpy()] = found["n"].to_numpy()
    return counts


def sets(documents: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Every document's doc_id, set and keys; equal sets have the same ``digest``, empty ones NULL."""
    counts = token_counts(documents, shingle_words)
    limit = int(counts.mean() + 6 * counts.mean() ** 0.5) + 1

    @F.arrow_udf(f"struct<digest:binary,n:long,{','.join(f'{b}:long' for b in BITS)},parity:array<long>,keys:array<long>,rare:long>")
    def describe(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            found = tokens(text.as_py(), shingle_words)
            keys, rare = prefix_keys(found, counts, limit, percent)
            rows.append((xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None, len(found), *sketch(found, 64 * len(BITS)),
                         sketch(found, max(256, 1 << len(found).bit_length())), keys.view(np.int64), rare))
        columns = list(zip(*rows, strict=True)) if rows else [()] * (len(BITS) + 5)
        types = [pa.binary(), *[pa.int64()] * (len(BITS) + 1), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64()]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["digest", "n", *BITS, "parity", "keys", "rare"])

    return staged(documents.select("doc_id", describe(F.col("text").cast("binary")).alias("s")).select("doc_id", "s.*"), "shingle-sets")


def may_be_alike(percent: int) -> Column:
    """Whether rows a and b can be as alike as that, by their sizes and sketches."""
    size = F.least("a.n", "b.n") * 100 >= F.greatest("a.n", "b.n") * percent
    apart = sum(F.bit_count(F.col(f"a.{b}").bitwiseXOR(F.col(f"b.{b}"))) for b in BITS)
    return size & (apart * (100 + percent) <= (F.col("a.n") + F.col("b.n")) * (100 - percent))


def close_sketches(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose long sketches, in proportion to the sets, differ in no more bits than alike sets can.

    The larger set's sketch may be twice as long; its halves are then laid over each other.
    """
    def folded(long: Column, short: Column) -> Column:
        width = F.size(short)
        return F.when(F.size(long) > width, F.zip_with(F.slice(long, 1, width), F.slice(long, width + 1, width), Column.bitwiseXOR)).otherwise(long)

    about = nodes.select("node", "n", "parity")
    a, b = F.col("a.parity"), F.col("b.parity")
    apart = F.aggregate(F.zip_with(folded(a, b), folded(b, a), Column.bitwiseXOR), F.lit(0), lambda n, bits: n + F.bit_count(bits))
    both = (pairs.select(F.col("a").alias("x"), F.col("b").alias("y")).join(about.alias("a"), F.col("x") == F.col("a.node"))
            .join(about.alias("b"), F.col("y") == F.col("b.node")))
    return both.where(apart * (100 + percent) <= (F.col("a.n") + F.col("b.n")) * (100 - percent)).select(
        F.col("x").alias("a"), F.col("y").alias("b"))


def verified(pairs: DataFrame, documents: DataFrame, nodes: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose whole sets are alike.

    Texts are read again for these nodes only.  They stay where they are while the list of nodes is small enough to send to them.
    """
    @F.arrow_udf("array<long>")
    def shingles(texts: pa.Array) -> pa.Array:
        return pa.array([tokens(text.as_py(), shingle_words).view(np.int64) for text in texts], pa.list_(pa.int64()))

    pairs = staged(close_sketches(pairs, nodes, percent), "close-pairs")
    wanted = staged(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes.select("node", "doc_id"), "node"), "wanted")
    listed = F.broadcast(wanted) if wanted.count() <= SENT_ROWS else wanted
    whole = staged(documents.select("doc_id", "text").join(listed, "doc_id")
                   .select("node", shingles(F.col("text").cast("binary")).alias("tokens")), "verified-sets")
    both = (pairs.join(whole.select(F.col("node").alias("b"), F.col("tokens").alias("b_tokens")), "b")
            .join(whole.select(F.col("node").alias("a"), F.col("tokens").alias("a_tokens")), "a"))
    shared = F.size(F.array_intersect("a_tokens", "b_tokens"))
    union = F.size("a_tokens") + F.size("b_tokens") - shared
    return staged(both.where(shared * 100 >= union * percent).select("a", "b"), "alike")


def labelled(rows: DataFrame, links: DataFrame | None) -> DataFrame:
    """``rows`` with ``label``, the component of ``node`` over the links so far."""
    if links is None or links.isEmpty():
        return rows.withColumn("label", F.col("node"))
    members = links.select(F.col("a").alias("group"), F.explode(F.array("a", "b")).alias("node"))
    return rows.join(connected_components(members, members), "node", "left").withColumn("label", F.coalesce("label", "node"))


def crowd_pairs(crowds: DataFrame, percent: int, pivots: DataFrame | None, last: bool) -> tuple[DataFrame, DataFrame | None]:
    """Pairs to compare within crowded keys whose members are not yet in one component, and each key's pivot.

    The pivot is the member with the fewest rare tokens that is not linked to the key's last pivot.  The last round compares all
    members of different components.
    """
    mixed = crowds.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("key")
    open_keys = staged(crowds.join(mixed, "key"), "open-keys")
    if last:
        parts = F.ceil(F.col("members") / BLOCK)
        one = open_keys.withColumn("part", F.pmod(F.xxhash64("node"), parts)).alias("a")
        other = open_keys.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).alias("b")
        met = one.join(other, (F.col("a.key") == F.col("b.key")) & (F.col("a.part") == F.col("b.part")) & (F.col("a.node") < F.col("b.node")))
    else:
        drawn = F.lit(0)
        choice = open_keys
        if pivots is not None:
            before = open_keys.join(pivots, ["key", "node"]).select("key", F.col("label").alias("before"))
            choice, drawn = open_keys.join(before, "key", "left"), F.when(F.col("label") == F.col("before"), 1).otherwise(0)
        # One number to compare by: linked to the last pivot, rare tokens, node.
        rank = F.shiftleft(drawn.cast("long"), 62) + F.shiftleft(F.least("rare", F.lit(255)), NODE_BITS) + F.col("node")
        pivots = staged(choice.groupBy("key").agg(F.min(rank).alias("rank")).select(
            "key", F.col("rank").bitwiseAND(F.lit((1 << NODE_BITS) - 1)).alias("node")), "pivots")
        met = open_keys.join(pivots, ["key", "node"]).alias("a").join(open_keys.alias("b"), F.col("a.key") == F.col("b.key"))
    return met.where((F.col("a.label") != F.col("b.label")) & may_be_alike(percent)).select(
        F.col("a.node").alias("a"), F.col("b.node").alias("b")), pivots


def alike_components(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``documents`` (doc_id, text).

    Documents are linked if their shingle sets' intersection is at least ``percent`` in a hundred of their union.  ``component_id`` is
    the smallest doc_id that links lead to.  Equal sets are linked; a NULL or wordless text is linked with nothing.  A doc_id that
    several rows share stands for one text, and a row without doc_id is only linked with equal sets.
    """
    if not 80 <= percent <= 99:
        raise ValueError("percent must be between 80 and 99")
    if not 1 <= shingle_words <= len(PLACES):
        raise ValueError(f"shingle_words must be between 1 and {len(PLACES)}")
    rows = sets(documents, shingle_words, percent)
    about = ["n", *BITS, "rare"]
    nodes = staged(rows.where("digest IS NOT NULL").groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), *[F.any_value(c).alias(c) for c in [*about, "parity", "keys"]])
        .withColumn("node", F.monotonically_increasing_id()), "shingle-nodes")
    keys = nodes.select("node", F.explode("keys").alias("key")).repartition("key")
    shared = staged(keys.join(keys.groupBy("key").agg(F.count("*").alias("members")).where("members > 1"), "key"), "shared-keys")
    crowds = staged(shared.where(F.col("members") > CROWD).join(nodes.select("node", *about), "node"), "crowded-keys")
    few = shared.where(F.col("members") <= CROWD).select("key", "node")
    described = nodes.select("node", *about)
    pairs = (few.select("key", F.col("node").alias("x")).join(few.select("key", F.col("node").alias("y")), "key").where("x < y")
             .select("x", "y").distinct().join(described.alias("a"), F.col("x") == F.col("a.node"))
             .join(described.alias("b"), F.col("y") == F.col("b.node")).where(may_be_alike(percent)).select(F.col("x").alias("a"), F.col("y").alias("b")))
    links = pivots = None
    for last in [False] * PIVOT_ROUNDS + [True]:
        crowded, pivots = crowd_pairs(labelled(crowds, links), percent, pivots, last)
        # The first round also takes all pairs of keys that few sets share.
        candidates = staged((crowded if links is not None else crowded.union(pairs)).distinct(), "candidates")
        found = verified(candidates, documents, nodes, shingle_words, percent)
        links = found if links is None else links.union(found)
    grouped = labelled(nodes.select("node", "digest", "doc_id"), links)
    smallest = grouped.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    components = grouped.join(smallest, "label").select("digest", "component_id")
    return rows.select("doc_id", "digest", F.col("n").alias("n_shingles")).join(components, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
