"""Repost clusters and near-duplicate descriptions against brute force on built rows."""

from __future__ import annotations

import hashlib
import itertools
import random

from pyspark.sql import functions as F

from jobstar.operators import similarity
from jobstar.operators.components import posting_clusters
from jobstar.operators.similarity import near_duplicates


def test_clusters_follow_transitive_links(spark):
    cols = "job_url string, company_name string, job_title string, job_description string"
    rows = [("u1", "A", "T", "d"), ("u2", "A", "T", "d"), ("u2", "B", "S", "e"), ("u3", "B", "S", "e"),
            ("u4", "A", "T", None), ("u5", None, "T", "d"), ("u6", "C", "R", "f"), (None, "A", "T", "d")]
    # A chain u10 - u11 - ... - u40 linked pairwise, to need several rounds.
    rows += [(f"u{i}", "Z", f"t{i}", "x") for i in range(10, 41)]
    rows += [(f"u{i + 1}", "Z", f"t{i}", "x") for i in range(10, 40)]
    got = {r.job_url: (r.cluster, r.cluster_size) for r in posting_clusters(spark.createDataFrame(rows, cols)).collect()}
    assert got["u1"] == got["u2"] == got["u3"] == ("u1", 3)
    assert got["u4"] == ("u4", 1) and got["u5"] == ("u5", 1) and got["u6"] == ("u6", 1)
    assert all(got[f"u{i}"] == ("u10", 31) for i in range(10, 41))
    assert None not in got


def _shingles(text):
    w = text.lower().split()
    return {" ".join(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {" ".join(w)}


def test_near_duplicates_against_brute_force(spark):
    rng = random.Random(7)
    vocab = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(40):
        base = [rng.choice(vocab) for _ in range(rng.randint(30, 120))]
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 3)):
            edited = list(base)
            for _ in range(rng.randint(0, 3)):
                edited[rng.randrange(len(edited))] = rng.choice(vocab)
            texts.append(" ".join(edited))
    texts += ["short text", "Short  TEXT", "", "   "]
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "job_description string")
    got = {(r.a_sha256, r.b_sha256): r.similarity for r in near_duplicates(df).collect()}
    ids = {hashlib.sha256(t.encode()).hexdigest(): _shingles(t) for t in set(texts)}
    truth = {}
    for a, b in itertools.combinations(sorted(ids), 2):
        truth[(a, b)] = len(ids[a] & ids[b]) / len(ids[a] | ids[b])
    high = [p for p, s in truth.items() if s >= 0.9]
    assert high and sum(p in got for p in high) >= 0.95 * len(high)
    assert all(truth[p] >= 0.7 and abs(truth[p] - s) <= 0.1 for p, s in got.items())


def test_signature_is_the_least_seeded_hash_of_the_set(spark):
    sets = spark.createDataFrame([([5, -7, 2**62],), ([0],), (list(range(-5000, 5000)),)], "sh array<bigint>")
    seeds = F.sequence(F.lit(0), F.lit(6))
    plain = F.transform(seeds, lambda seed: F.array_min(F.transform("sh", lambda h: F.xxhash64(h, seed))))
    for row in sets.select(similarity.minhash(F.col("sh"), 7).alias("got"), plain.alias("wanted")).collect():
        assert row.got == row.wanted
