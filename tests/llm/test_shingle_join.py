"""The Jaccard join against all pairs."""

import random

import pytest

from jobstar.llm import shingle_join


def shingles(text, width):
    words = (text or "").lower().split()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def expected(documents, width, percent):
    sets = {doc_id: shingles(text, width) for doc_id, text in documents}
    label = {doc_id: doc_id for doc_id in sets}
    changed = True
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return {doc_id: (len(found), label[doc_id]) for doc_id, found in sets.items()}


def families(rng, words_each=120):
    """Made-up texts: families of edited copies, chains of copies of copies, and a passage that all share."""
    word = lambda: "w%d" % rng.randrange(5000)
    shared = [word() for _ in range(60)]
    texts = []
    for family in range(6):
        base = shared + [word() for _ in range(words_each)]
        for copy in range(25):
            text = list(base)
            for _ in range(rng.randrange(5)):
                text[rng.randrange(len(text))] = word()
            texts.append(" ".join(text))
            if family % 2:
                base = text
    return texts + [" ".join(word() for _ in range(rng.randrange(30))) for _ in range(60)]


@pytest.mark.parametrize("width,percent,limit", [(3, 90, None), (5, 80, 1)])
def test_equals_all_pairs(spark, monkeypatch, width, percent, limit):
    if limit:  # nearly all tokens count as frequent, so keys are pairs
        keys = shingle_join.prefix_keys
        monkeypatch.setattr(shingle_join, "prefix_keys", lambda found, counts, _, percent: keys(found, counts, limit, percent))
    texts = families(random.Random(width + percent))
    documents = [*enumerate([*texts, None, "", " \t", "One", "one", "a b", "a  B", texts[0].upper(), "long " + " ".join(texts[:40])], start=10)]
    found = shingle_join.alike_components(spark.createDataFrame(documents[::-1], "doc_id long, text string"), width, percent)
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert {r[0]: (r[1], r[2]) for r in found.collect()} == expected(documents, width, percent)


def test_empty_table_and_odd_rows(spark):
    schema = "doc_id long, text string, n long, node string"
    assert shingle_join.alike_components(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a b", 1, "x"), (1, "a b", 1, "x"), (None, "a b", 2, None), (None, None, 3, None)]
    found = [tuple(r) for r in shingle_join.alike_components(spark.createDataFrame(rows, schema)).collect()]
    assert sorted(found, key=str) == sorted([(1, 1, 1), (1, 1, 1), (None, 1, 1), (None, 0, None)], key=str)
