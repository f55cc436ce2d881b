"""Corpus operators on small hand-made tables, each against a plain version of the same rule.

All credentials, cards, addresses and keys in these texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from jobstar.llm import (contamination, fingerprints, language, lengths, mixing, near_copies, personal_data, secret_scan, sharding, spans,
                         token_files, tokens)

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = "the and of river stone cloud amber winter green paper bridge candle forest window garden".split()


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(50)) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None, str | None, str | None]]:
    """(doc_id, text, lang, source): ordinary, copied, edited, odd and missing texts."""
    base = prose(1, 400)
    rows = [(i, prose(i, 50 + i), "en", f"s{i % 3}") for i in range(10, 30)]
    rows += [(1, base, "en", "s0"), (2, base, "en", "s1"), (3, base.upper(), None, "s0")]
    rows += [(40, None, "en", "s1"), (41, "", None, None), (42, "1 2 3", "en", ""), (43, "é ß\n\n  x , y . \t\nZ", "de", None)]
    return [*rows, (50, "a\nb\na", "en", "s2"), (50, "a\nb\na", "en", "s2"), (51, "long " * 30_000, "en", "s2")]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame(texts, "doc_id long, text string, lang string, source string").withColumn("n_words", F.lit("clash"))


def test_near_copies_reach_their_smallest_id(documents):
    found = {r["doc_id"]: r for r in near_copies.near_copies(documents).collect()}
    assert found[1]["component_id"] == found[2]["component_id"] == found[3]["component_id"] == 1
    assert found[40]["fingerprint"] == found[41]["fingerprint"] == "0" * 16 and found[41]["component_id"] == 40
    assert found[10]["component_id"] == 10


@pytest.mark.parametrize("max_bits", [1, 2])
@pytest.mark.parametrize("crowd", [0, 3, 1000])
def test_links_connect_exactly_the_close_fingerprints(spark, max_bits, crowd):
    draw = np.random.default_rng(5)
    centres = draw.integers(0, 2**63, 12)
    values = {int(c) for c in centres}
    for c in centres.tolist():  # families of fingerprints one to four bits from a centre
        for _ in range(25):
            values.add(c ^ sum(1 << int(b) for b in set(draw.integers(0, 63, draw.integers(1, 5)).tolist())))
    values = sorted(values)

    def groups(links) -> set[frozenset[int]]:
        parent = {v: v for v in values}

        def top(v):
            while parent[v] != v:
                v = parent[v]
            return v

        for a, b in links:
            parent[top(a)] = top(b)
        out: dict[int, set[int]] = {}
        for v in values:
            out.setdefault(top(v), set()).add(v)
        return {frozenset(g) for g in out.values()}

    near = [(a, b) for i, a in enumerate(values) for b in values[i + 1:] if (a ^ b).bit_count() <= max_bits]
    found = near_copies.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fp long"), max_bits, crowd).collect()
    assert groups(map(tuple, found)) == groups(near)


def test_first_copy_stays(documents):
    kept = near_copies.keep_first_copies(documents)
    assert kept.columns == documents.columns
    ids = sorted(r["doc_id"] for r in kept.collect())
    assert ids == sorted({*range(10, 30), 1, 40, 42, 43, 50, 51})


def test_only_the_copy_goes_if_texts_share_an_id(spark):
    rows = [(1, prose(1, 100)), (2, prose(1, 100)), (2, prose(2, 100)), (3, prose(3, 100))]
    kept = near_copies.keep_first_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect())) == [rows[0], *rows[2:]]


@pytest.mark.parametrize("block_chars", [10**6, 60])
def test_benchmark_overlap(spark, documents, texts, block_chars):
    by_id = {t[0]: t[1] for t in texts}
    item = " ".join(by_id[12].split()[5:20])
    items = spark.createDataFrame([(7, item), (7, item), (8, "z 4"), (9, "Long LONG long"), (10, None), (11, prose(99, 30))],
                                  "item_id long, text string")
    found = {r["doc_id"]: r["o"] for r in contamination.with_overlap(documents, items, "o", 10, block_chars).collect()}
    assert [tuple(s) for s in found[12]["spans"]] == [(5, 20)] and found[12]["items"] == ["7"]
    assert tuple(found[12]["longest"]) == (15, 5, "7", 0)
    assert [tuple(s) for s in found[51]["spans"]] == [(0, 30_000)] and found[51]["items"] == ["9"]
    assert found[13]["spans"] == found[40]["spans"] == [] and found[40]["n_words"] == 0
    clean = contamination.without_benchmark(documents, items)
    assert clean.columns == documents.columns and {12, 51}.isdisjoint(r["doc_id"] for r in clean.collect())
    assert clean.count() == documents.count() - 2


def test_secrets_and_personal_data(spark):
    key = "AKIA" + "Q7" * 8
    text = f"é password = 'abcdef123456789' token=short {key} and 0123456789abcdef0123 ghp_{'a1B2' * 9}"
    rows = secret_scan.secrets(spark.createDataFrame([(1, text), (2, None), (3, "pass word")], "doc_id long, text string"))
    first, *others = sorted(rows.collect())
    spans = dict(s.split(":", 1) for s in first["spans"].split(","))
    at = {name: f"{text.index(s)}:{text.index(s) + len(s)}" for name, s in
          {"assign": "password = 'abcdef123456789", "access": key, "hex": "0123456789abcdef0123", "code_host": f"ghp_{'a1B2' * 9}"}.items()}
    assert spans == at and (first["n_assign"], first["n_access"], first["n_hex"]) == (1, 1, 1)
    assert [r["spans"] for r in others] == ["", ""]

    text = "ü mail a.b@c.example.org, call +44 20 7946 0958, card 4111 1111 1111 1111, not 4111 1111 1111 1112; 10.0.0.255 10.0.0.256 GB82 WEST 1234 5698 7654 32"
    row = personal_data.personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    found = {text[int(s.split(":")[1]):int(s.split(":")[2])]: s.split(":")[0] for s in row["spans"].split(",")}
    assert found == {"a.b@c.example.org": "email", "+44 20 7946 0958": "phone", "4111 1111 1111 1111": "card", "10.0.0.255": "ip",
                     "GB82 WEST 1234 5698 7654 32": "iban"}
    assert row["scores"].split(",")[0] == "1.0"


def test_account_numbers_before_other_words(spark):
    accounts = ["AT61 1904 3002 3457 3201", "AT611904300234573201", "BE68 5390 0754 7034", "ES91 2100 0418 4502 0005 1332",
                "PL61 1090 1014 0000 0712 1981 2874", "NO93 8601 1117 947", "MT84 MALT 0110 0001 2345 MTLC AST0 01S", "DE89 3704 0044 0532 0130 00"]
    text = " BIC ".join(accounts) + " 42 " + " ".join(accounts) + " AT61 1904 3002 3457 3202"
    row = personal_data.personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    spans = [s.split(":") for s in row["spans"].split(",")]
    assert [text[int(start):int(end)] for kind, start, end in spans if kind == "iban"] == accounts * 2


def test_trigram_queries():
    assert secret_scan.trigram_query("[0-9a-f]{16,}") == []
    assert secret_scan.trigram_query("(?i)(token|api_?key)=") == [
        {frozenset({"tok", "oke", "ken", "en="}), frozenset({"api", "pik", "ike", "key", "ey="}),
         frozenset({"api", "pi_", "i_k", "_ke", "key", "ey="})}]


def test_token_files_round_trip(spark, documents, texts, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    token_files.write_token_files(documents, str(tmp_path / "tokens"), TOKENIZER, group_ids=3000)
    found = sorted((tuple(r) for r in token_files.read_token_files(spark, str(tmp_path / "tokens")).collect()), key=lambda r: r[1])
    start = 0
    for (doc_id, text, *_), row in zip(sorted(texts, key=lambda t: t[0]), found, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert row == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def assert_ids_of_whole_texts(texts: list[str]) -> None:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    ids, places = tokens.Encoder(TOKENIZER).encode(pa.array(texts, pa.large_string()))
    for text, start, end in zip(texts, places, places[1:]):
        assert ids[start:end].tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_blank_lines_keep_their_ids():
    assert_ids_of_whole_texts(["A paragraph.\n\nSecond one", "x\n\n\ny", "x \ny\nz", "\n\na", "\nb"])


def test_unusual_white_space_keeps_its_ids():
    assert_ids_of_whole_texts(["one", "\u00a0 two", "three\t", "\t four", "\u3000\u00a0", " ", "five \r"])


def test_end_marks_in_texts_are_one_token():
    assert_ids_of_whole_texts(["one two<|endoftext|>three, four", "<|endoftext|>", "a\n<|endoftext|> \nb", "<|end of text|>"])


def test_blocks_decode_from_a_checkpoint():
    ids = np.random.default_rng(1).zipf(1.3, 400_000).clip(0, 50_000).astype(np.uint32)
    coder = token_files.Coder(token_files.scaled_frequencies(ids))
    block = coder.encode(ids)
    assert (coder.decode(block) == ids).all()
    stretch = token_files.LANES * token_files.STEPS
    later = {"n_ids": len(ids) - 2 * stretch, "words": block["words"], "states": block["states"][16 * token_files.LANES:],
             "places": block["places"][2:], "checksums": block["checksums"][2:]}
    assert (coder.decode(later) == ids[2 * stretch:]).all()
    with pytest.raises(ValueError):
        coder.decode(block | {"checksums": [0] * len(block["checksums"])})


def test_mix_meets_its_targets(documents, texts):
    rows = mixing.mix(documents).collect()
    size = [len(re.findall(r"[^\x20\x09-\x0D]+", t[1] or "")) for t in texts]
    assert len(rows) == len(texts) and sum(r["size"] for r in rows) == sum(size)
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in rows)
    targets = {(r["source_size"], r["target"]) for r in rows}
    assert sum(t for _, t in targets) == pytest.approx(1.5 * sum(size))
    for source_size, target in targets:
        assert abs(sum(r["taken"] for r in rows if r["source_size"] == source_size) - target) <= mixing.BLOCK_WORDS / 2 + 1
    assert sorted(rows) == sorted(mixing.mix(documents.repartition(5)).collect())


def test_quotas_are_those_of_the_highest_quotients(spark):
    targets = [1000.0, 333.0, 70.0, 31.0]
    quotas = [r[0] for r in spark.createDataFrame([(t,) for t in targets], "t double").select(mixing.quota(F.col("t"), 64)).collect()]
    seats = [0] * len(targets)
    for _ in range(sum(quotas)):
        seats[max(range(len(targets)), key=lambda i: targets[i] / (2 * seats[i] + 1))] += 1
    assert sorted(quotas) == sorted(seats)


def test_mixed_documents_repeat_whole_texts(documents):
    mixed = mixing.mixed_documents(documents.where("doc_id < 45"))
    assert mixed.columns == documents.columns
    taken = {r["doc_id"]: r["taken"] for r in mixing.mix(documents.where("doc_id < 45")).collect()}
    words: dict[int, int] = {}
    for r in mixed.collect():
        words[r["doc_id"]] = words.get(r["doc_id"], 0) + len(r["text"].split())
    assert {k: v for k, v in taken.items() if v} == {k: v for k, v in words.items() if k != 43} | ({43: taken[43]} if taken[43] else {})


def test_fingerprints_ignore_order_and_follow_edits(spark):
    row = spark.createDataFrame([("x\ny\nz", "z\nx\ny", "x\nz", "y", "q")], "a string, b string, c string, d string, e string").select(
        *[fingerprints.multiset_hash(F.col(c)).alias(c) for c in "abcde"]).select(
        "*", fingerprints.updated(F.col("a"), deleted=F.col("d")).alias("less"), fingerprints.likeness(F.col("a"), F.col("c")).alias("near"),
        fingerprints.likeness(F.col("a"), F.col("e")).alias("far")).first()
    assert row["a"] == row["b"] != row["c"] == row["less"]
    assert row["near"] > 0.6 > 0.3 > row["far"]


@pytest.mark.parametrize("n", [1, 30, 200, 1000, 10_000])
def test_likeness_holds_for_long_texts(spark, n):
    def text(*lines: range) -> str:
        return "\n".join(f"line {i}" for part in lines for i in part)

    base = text(range(n))
    others = {"none": text(range(n, 2 * n)), "half": text(range(n // 2), range(n, n + n - n // 2)), "most": text(range(1, n + 1)),
              "repeated": "\n".join(["again"] * n)}
    vectors = spark.createDataFrame([(name, base, other) for name, other in others.items()], "name string, a string, b string").select(
        "name", fingerprints.multiset_hash(F.col("a")).alias("a"), fingerprints.multiset_hash(F.col("b")).alias("b"))
    near = {r["name"]: r["near"] for r in vectors.select("name", fingerprints.likeness(F.col("a"), F.col("b")).alias("near")).collect()}
    assert near["none"] == near["repeated"] == 0
    if n > 1:
        assert abs(near["half"] - 0.5) < 0.2 and 1 > near["most"] > 0.8


@pytest.mark.parametrize("range_bytes", [10**7, 2000])
def test_edited_texts_use_the_next_document(documents, texts, range_bytes):
    rows = fingerprints.with_next(documents.where("doc_id <> 50").select("doc_id", "text"), ["doc_id"], range_bytes).collect()
    ids = sorted({t[0] for t in texts} - {50}, reverse=True)
    assert {r["doc_id"]: r["next_doc_id"] for r in rows} == dict(zip(ids, [*ids[1:], ids[0]], strict=True))
    assert len(rows) == len(ids)


def test_length_histogram(documents):
    rows = lengths.length_histogram(documents, TOKENIZER).orderBy("n_tokens").collect()
    each = [r["n_tokens"] for r in rows for _ in range(r["n_documents"])]
    assert len(each) == documents.count()
    for r in rows:
        assert r["truncated_tokens"] == sum(min(n, r["n_tokens"]) for n in each) and r["n_longer"] == sum(n > r["n_tokens"] for n in each)


def test_shards_are_even_and_gapless(spark):
    rows = [(i, "x" * (i % 97)) for i in range(3000)] + [(5000, "same")] * 1500 + [(None, None)]
    found = sharding.shards(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    total = sum(r["size"] for r in found)
    for shard in range(8):
        held = [r for r in found if r["shard"] == shard]
        assert abs(sum(r["size"] for r in held) - total / 8) <= 100
        assert sorted(r["slot"] for r in held) == list(range(len(held)))


def test_languages(spark):
    draw = random.Random(3)
    words = {"en": "the house and with this water which they there".split(), "de": "das haus und mit wasser welche nicht über schön".split(),
             "fr": "la maison et avec cette eau qui où être".split()}
    rows = [(i, " ".join(draw.choice(words[lang]) for _ in range(20)), lang) for i, lang in enumerate(list(words) * 60)]
    rows += [(900, None, "en"), (901, "12 34 ...", None), (None, "das haus", None)]
    found = language.languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    truth = {r[0]: r[2] for r in rows}
    assert all(r["lang_pred"] == truth[r["doc_id"]] for r in found if r["held_out"] and r["doc_id"] < 900)
    assert {r["lang_pred"] for r in found if r["doc_id"] in (900, 901)} == {"und"} and len(found) == len(rows)
    unlabelled = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    assert language.languages(unlabelled).first()["lang_pred"] == "und"


def test_classifiers_are_fitted_in_little_memory():
    texts, labels = [prose(i, 40) for i in range(600)], ["en", "de", "fr"] * 200
    tracemalloc.start()
    language.LanguageModel.fit(texts, labels, steps=2)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 4 * len(texts) * language.FEATURES  # as much as one number for each text and feature


def test_texts_in_no_known_language_go(spark):
    draw = random.Random(4)
    words = {"en": "the house and with this water which they there".split(), "de": "das haus und mit wasser welche nicht über schön".split()}
    rows = [(i, " ".join(draw.choice(words[lang]) for _ in range(20)), lang) for i, lang in enumerate(list(words) * 60)]
    rows += [(500, "the water und das haus with this", None), (501, "House", None)]
    unknown = ["Это длинный русский текст о погоде и реке", "这是一个关于河流和天气的中文句子没有空格",
               "qzXvKjWq8kZpYvBxQjGfRkXwZmVbNcXzLkJhGfDsQpWoXq", None, "12 34"]  # the third is made-up encoded junk
    rows += [(600 + i, text, None) for i, text in enumerate(unknown)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = language.in_known_language(documents)
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [*range(120), 500, 501]


def test_empty_tables(spark, documents, tmp_path):
    none = documents.where("false")
    items = spark.createDataFrame([], "item_id long, text string")
    results = [near_copies.near_copies(none), near_copies.keep_first_copies(none), contamination.contamination(none, items),
               secret_scan.secrets(none), personal_data.personal_data(none), mixing.mix(none), mixing.mixed_documents(none),
               fingerprints.edited_fingerprints(none), lengths.length_histogram(none, TOKENIZER), sharding.shards(none),
               language.languages(none)]
    assert [r.count() for r in results] == [0] * len(results)
    assert contamination.contamination(documents, items).where("contaminated").count() == 0
    token_files.write_token_files(none, str(tmp_path / "none"), TOKENIZER)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("targets,block", [([96] * 300, 64), ([10, 20, 30, 0, 1], 8), ([1000003, 17, 17, 17, 5], 8), ([3] * 7, 8), ([0, 0], 8)])
def test_blocks_go_to_the_highest_quotients(spark, targets, block):
    table = spark.createDataFrame([(i, float(t)) for i, t in enumerate(targets)], "source_no long, target double")
    blocks = [0] * len(targets)
    for _ in range(round(sum(targets) / block) if max(targets) < 10**6 else 0):  # the rule itself, one block at a time
        best = max(range(len(targets)), key=lambda i: (targets[i] / (2 * blocks[i] + 1), -i))
        blocks[best] += 1
    found = {r.source_no: r.blocks for r in mixing.apportioned(table, block).collect()}
    assert sum(found.values()) == round(sum(targets) / block)
    if any(blocks):
        assert [found[i] for i in range(len(targets))] == blocks


def test_small_sources_together_meet_their_targets(spark):
    rows = [(i, f"s{i:03}", " ".join(["word"] * 96)) for i in range(300)]
    found = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, text string"), weights=(1,), share=1.0).collect()
    assert sum(r.taken for r in found) == 28_800 and all(abs(r.taken - 96) <= 8 for r in found)


def test_places_of_many_matches(spark):
    draw = random.Random(9)
    texts = ["", "x", "ab" * 300, "".join(draw.choice("abé ") for _ in range(5000)), "a" * 255 + "b", "ab" * 256, "xab" * 257 + "é"]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = table.select("i", spans.match_spans(F.col("t"), "a+b", 2, "kind", lambda match: F.length(match) < 4).alias("spans")).collect()
    for row in found:
        expected = [(m.start(), 2, m.end(), f"kind:{m.start()}:{m.end()}", m[0]) for m in re.finditer("a+b", texts[row.i]) if len(m[0]) < 4]
        assert [tuple(s) for s in row.spans] == expected


@pytest.mark.parametrize("seed", range(12))
def test_overlaps_equal_a_plain_search(seed):
    draw, window = random.Random(seed), 2 + seed % 3

    def some(n: int) -> list[str]:
        return [draw.choice("abc") for _ in range(n)]

    items = [(str(i), some(draw.randrange(9))) for i in range(6)]
    items += [("0", some(7)), ("shared", some(2) + items[2][1] + some(2))]
    documents = [some(draw.randrange(25)) for _ in range(30)]
    index = contamination.ItemSuffixes.build([(i, " ".join(words).encode()) for i, words in items], window)
    for words, found in zip(documents, contamination.overlaps([" ".join(d).encode() for d in documents], index), strict=True):
        hit, ids, longest = set(), set(), 0
        for item_id, item in items:
            least = min(window, len(item))
            for size in range(least, len(item) + 1) if item else ():
                runs = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)}
                for start in range(len(words) - size + 1):
                    if tuple(words[start:start + size]) in runs:
                        hit |= {*range(start, start + size)}
                        ids.add(item_id)
                        longest = max(longest, size)
        assert {i for s in found["spans"] for i in range(s["start"], s["end"])} == hit and found["items"] == sorted(ids)
        match = found["longest"]
        assert (match["n_words"] if match else 0) == longest
        if match:
            run = words[match["start"]:match["start"] + longest]
            assert any(match["item_id"] == i and item[match["item_start"]:match["item_start"] + longest] == run for i, item in items)


def test_a_shared_passage_does_not_cut_a_match_short(spark):
    item = prose(5, 40)
    shared = " ".join(item.split()[12:28])
    items = spark.createDataFrame([("a", f"{prose(6, 9)} {shared} {prose(7, 9)}"), ("b", item)], "item_id string, text string")
    found = contamination.with_overlap(spark.createDataFrame([(1, item)], "doc_id long, text string"), items, "o").first()["o"]
    assert tuple(found["longest"]) == (40, 0, "b", 0)
