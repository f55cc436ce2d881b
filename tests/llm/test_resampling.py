"""Importance resampling against a plain version."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from jobstar.llm.resampling import cutoff, resampled


def plain_features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(f.encode()) % 10000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def expected(documents, target, percent, least):
    s = Counter(b for _, text in documents for b in plain_features(text)[1])
    t = Counter(b for text in target for b in plain_features(text)[1])
    s_all, t_all = sum(s.values()), sum(t.values())
    rows = {}
    for doc_id, text in documents:
        n_words, found = plain_features(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (s_all + 10000) / ((s[b] + 1) * (t_all + 10000)))) for b in found]
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gains) // len(gains) if gains else 0
        rows[doc_id] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, n_words]
    large = sorted((-r[2], doc_id) for doc_id, r in rows.items() if r[4] >= least)
    for rank, (_, doc_id) in enumerate(large[:percent * len(large) // 100], start=1):
        rows[doc_id][3] = rank
    return {doc_id: tuple(r[:4]) for doc_id, r in rows.items()}


def test_equals_plain_version(spark):
    rng = random.Random(3)
    words = ["Alpha", "beta", "GAMMA", "délta", "É", "x1", "it's", "semi;colon", "中文"]
    documents = [(i, " ".join(rng.choices(words, k=rng.randrange(60)))) for i in range(400)]
    documents += [(1000, None), (1001, ""), (1002, "one"), (1003, "beta " * 30000)]
    target = ["délta gamma x1", None, "beta délta"]
    found = resampled(spark.createDataFrame(documents, "doc_id long, text string"),
                      spark.createDataFrame([(t,) for t in target], "text string"), percent=25, least_words=20)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == expected(documents, target, 25, 20)


@pytest.mark.parametrize("drawn", [0, 1, 499, 500, 1999, 2000])
def test_cutoff_with_ties_and_a_coarse_sketch(spark, drawn):
    rows = spark.range(2000).select(F.col("id").alias("doc_id"), (F.col("id") % 4).alias("score"))
    first = sorted((-(i % 4), i) for i in range(2000))[:drawn]
    assert {r.doc_id for r in rows.where(cutoff(rows, drawn, sketch=10)).collect()} == {i for _, i in first}


def test_empty_tables_and_clashing_columns(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resampled(empty, empty).count() == 0
    odd = spark.createDataFrame([(None, "a b", 1), (2, None, 2), (2, None, 2)], "doc_id long, text string, score long")
    assert resampled(odd, empty, percent=100, least_words=0).count() == 3
