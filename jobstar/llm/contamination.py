"""Benchmark text inside training documents, found with suffix arrays over the documents.

Documents are read in shards.  A shard's words form one sequence whose suffixes are sorted by their first
``window`` words; every suffix of the benchmark items is then looked up by binary search, which gives the
places where the item's next ``window`` words occur.  Places that continue each other in the same item form one longer verbatim
match.
A suffix whose first two words follow each other in no item cannot match and is left out of the array.

The benchmark travels to the tasks in blocks of bounded size.  A larger benchmark takes more passes over the
documents, not more memory.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstar.llm.staging import staged

#: Bytes of benchmark text that one pass over the documents looks for.  Their index takes about 10 times as much memory.
BLOCK_CHARS = 8_000_000
#: Words whose suffixes are sorted at once.
SHARD_WORDS = 1_000_000

#: Upper case to lower case, other ASCII characters but digits and lower case to a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                   for b in range(256))

OVERLAP = ("n_words long, spans array<struct<start:long,end:long>>, items array<string>, "
           "longest struct<n_words:long,start:long,item_id:string,item_start:long>")


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-case words of a UTF-8 text: runs of digits, letters and any other non-ASCII characters."""
    return (text or b"").translate(WORD_BYTES).split()


@dataclass
class ItemSuffixes:
    """The distinct windows of a block of benchmark items, ready to be looked up."""

    numbers: dict[bytes, int]   # word to number, from 1
    pairs: np.ndarray           # whether a hashed pair of word numbers starts a window
    windows: np.ndarray         # word numbers of each window, 0 after its end
    lengths: np.ndarray         # words in each window
    sources: np.ndarray         # where each window occurs in the items, as if they followed each other, window after window
    held: np.ndarray            # where each window's sources start in ``sources``
    starts: np.ndarray          # where each item starts
    item_ids: list[str]         # id of each item, by start

    def sources_of(self, window: int) -> np.ndarray:
        return self.sources[self.held[window]:self.held[window + 1]]

    def item_of(self, sources: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, sources, "right") - 1

    @staticmethod
    def pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return (first * 1_000_003 + second) & 0x3FFFFF

    @classmethod
    def build(cls, items: list[tuple[str, bytes | None]], window: int) -> ItemSuffixes:
        numbers: dict[bytes, int] = {}
        parts, starts, item_ids = [], [0], []
        for item_id, text in sorted(items, key=lambda item: (item[0], item[1] or b"")):
            words = np.array([numbers.setdefault(w, len(numbers) + 1) for w in words_of(text)], np.int32)
            if len(words):
                parts.append(np.concatenate((words, np.zeros(window, np.int32))))
                starts.append(starts[-1] + len(parts[-1]))
                item_ids.append(item_id)
        text = np.concatenate([np.zeros(0, np.int32), *parts])
        starts = np.array(starts[:-1], np.int64)
        size = np.diff(np.append(starts, len(text))) - window
        sources = np.flatnonzero(text)
        item = np.searchsorted(starts, sources, "right") - 1
        sources = sources[(sources == starts[item]) | (sources - starts[item] <= size[item] - window)]
        if not len(sources):
            return cls({}, np.zeros(1 << 22, bool), np.zeros((0, window), np.int32), sources, sources, np.zeros(1, np.int64), starts, item_ids)
        order = np.lexsort([text[sources + i] for i in reversed(range(window))])
        sources = sources[order]
        new = np.zeros(len(sources), bool)
        new[0] = True
        for i in range(window):
            column = text[sources + i]
            new[1:] |= column[1:] != column[:-1]
        first = np.flatnonzero(new)
        windows = np.stack([text[sources[first] + i] for i in range(window)], axis=1)
        lengths = (windows > 0).sum(axis=1)
        pairs = np.zeros(1 << 22, bool)
        if lengths.min() == 1:
            pairs[:] = True
        else:
            pairs[cls.pair(windows[:, 0].astype(np.int64), windows[:, 1].astype(np.int64))] = True
        return cls(numbers, pairs, windows, lengths, sources, np.append(first, len(sources)), starts, item_ids)

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place, window) of every window that occurs in a sequence of word numbers, 0 for unknown words."""
        window = self.windows.shape[1]
        padded = np.concatenate((words, np.zeros(window, np.int64)))
        suffixes = np.flatnonzero((words > 0) & self.pairs[self.pair(words, padded[1:len(words) + 1])])
        if not len(suffixes) or not len(self.lengths):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        bits = (len(self.numbers) + 1).bit_length()
        per_key = 63 // bits

        def packed(columns) -> list[np.ndarray]:
            keys = []
            for first in range(0, window, per_key):
                key = columns(first).astype(np.int64)
                for i in range(first + 1, first + per_key):
                    key = key << bits | (columns(i) if i < window else 0)
                keys.append(key)
            return keys

        keys = packed(lambda i: padded[suffixes + i])
        order = np.lexsort(keys[::-1])
        array = [k[order] for k in keys]

        def position(wanted: list[np.ndarray], after_equal: bool) -> np.ndarray:
            """Where each wanted key would be inserted before or after its equals, by one binary search for all."""
            below, above = np.zeros(len(wanted[0]), np.int64), np.full(len(wanted[0]), len(order), np.int64)
            while (open_ := below < above).any():
                middle = np.minimum((below + above) // 2, len(order) - 1)
                less, equal = np.zeros(len(middle), bool), np.ones(len(middle), bool)
                for have, want in zip(array, wanted, strict=True):
                    less |= equal & (have[middle] < want)
                    equal &= have[middle] == want
                less |= equal & after_equal
                below = np.where(open_ & less, middle + 1, below)
                above = np.where(open_ & ~less, middle, above)
            return below

        after = len(self.numbers) + 1
        first = position(packed(lambda i: self.windows[:, i]), False)
        count = position(packed(lambda i: np.where(i < self.lengths, self.windows[:, i], after)), True) - first
        windows = np.repeat(np.arange(len(count)), count)
        within = np.arange(len(windows)) - np.repeat(np.cumsum(count) - count, count)
        return suffixes[order[first[windows] + within]], windows


def longest_match(places: np.ndarray, windows: np.ndarray, index: ItemSuffixes) -> dict:
    """The longest run of words that a document shares with an item, the first of several.  Windows are sorted by place.

    Keeps, for each source of the windows at one place, where its match began, and extends those that go on at the next place.
    """
    best, last = (0, 0, 0), -2
    open_sources = open_begins = np.zeros(0, np.int64)
    cuts = np.append(np.flatnonzero(np.diff(places, prepend=-1)), len(places))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        place = int(places[a])
        found = [index.sources_of(w) for w in windows[a:b]]
        sources = np.concatenate(found)
        ends = place + np.repeat(index.lengths[windows[a:b]], [len(f) for f in found])
        order = np.argsort(sources)
        sources, ends, begins = sources[order], ends[order], np.full(len(sources), place)
        if place == last + 1:
            _, here, before = np.intersect1d(sources, open_sources + 1, assume_unique=True, return_indices=True)
            begins[here] = open_begins[before]
        top = int(np.argmax(ends - begins))
        if ends[top] - begins[top] > best[0]:
            best = int(ends[top] - begins[top]), int(begins[top]), int(sources[top] - place + begins[top])
        last, open_sources, open_begins = place, sources, begins
    item = int(index.item_of(np.array([best[2]]))[0])
    return {"n_words": best[0], "start": best[1], "item_id": index.item_ids[item], "item_start": best[2] - int(index.starts[item])}


def describe(size: int, places: np.ndarray, windows: np.ndarray, index: ItemSuffixes) -> dict:
    """The overlap of one document of ``size`` words from its places and windows, both by place."""
    out = {"n_words": size, "spans": [], "items": [], "longest": None}
    if len(places):
        order = np.lexsort((index.lengths[windows], places))
        places, windows = places[order], windows[order]
        ends = np.maximum.accumulate(places + index.lengths[windows])
        new = np.flatnonzero(np.append(True, places[1:] > ends[:-1]))
        out["spans"] = [{"start": int(a), "end": int(b)}
                        for a, b in zip(places[new], ends[np.append(new[1:], len(places)) - 1], strict=True)]
        holders = np.unique(np.concatenate([index.item_of(index.sources_of(w)) for w in np.unique(windows)]))
        out["items"] = sorted({index.item_ids[i] for i in holders})
        out["longest"] = longest_match(places, windows, index)
    return out


def overlaps(texts: list[bytes | None], index: ItemSuffixes) -> list[dict]:
    """The overlap of each text with the items, shard by shard."""
    out, shard, held = [], [], 0

    def search() -> None:
        starts = np.cumsum([0, *(len(words) + 1 for words in shard)])
        places, windows = index.find(np.concatenate([np.append(words, 0) for words in shard]))
        owner = np.searchsorted(starts, places, "right") - 1
        order = np.argsort(owner, kind="stable")
        places, windows, cuts = places[order], windows[order], np.searchsorted(owner[order], np.arange(len(shard) + 1))
        out.extend(describe(len(words), places[cuts[i]:cuts[i + 1]] - starts[i], windows[cuts[i]:cuts[i + 1]], index)
                   for i, words in enumerate(shard))

    known = index.numbers.get
    for text in texts:
        words = words_of(text)
        shard.append(np.array([known(w, 0) for w in words], np.int64))
        held += len(words)
        if held >= SHARD_WORDS:
            search()
            shard, held = [], 0
    if shard:
        search()
    return out


def overlap_finder(index: Broadcast):
    """Column function from UTF-8 texts to their overlap with the broadcast items."""
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    longest = pa.struct([("n_words", pa.int64()), ("start", pa.int64()), ("item_id", pa.string()), ("item_start", pa.int64())])
    kind = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(span)), ("items", pa.list_(pa.string())), ("longest", longest)])

    @F.arrow_udf(OVERLAP)
    def overlap(texts: pa.Array) -> pa.Array:
        return pa.array(overlaps(texts.to_pylist(), index.value), kind)

    return overlap


def with_overlap(documents: DataFrame, benchmark: DataFrame, name: str, window: int = 10,
                 block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Add a struct column ``name`` that tells where each text repeats ``benchmark`` (item_id, text) word for word.

    Fields: ``n_words``; ``spans`` of hit words, which do not overlap (end exclusive); ``items`` with an occurring
    window, sorted; ``longest``, the longest verbatim match, its place and its item.  A window is ``window``
    consecutive words of an item, or all of a shorter item.  NULL and wordless texts match nothing; an item
    without an id counts as the item ''.  Repeated items count once.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
                             F.col("text").cast("binary").alias("text"))
    chars = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-chars // block_chars))
    spark = documents.sparkSession
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().collect()
        index = spark.sparkContext.broadcast(ItemSuffixes.build([tuple(r) for r in rows], window))
        found = overlap_finder(index)(F.col("text").cast("binary"))
        if block == 0:
            documents = documents.withColumn(name, found)
        else:
            documents = documents.withColumn("_more", found).withColumn(name, joined(F.col(name), F.col("_more"))).drop("_more")
        if blocks > 1:
            documents = staged(documents, "benchmark-block")
    return documents


def joined(a: Column, b: Column) -> Column:
    """The overlap of a text with two blocks of items."""
    def merge(merged: Column, span: Column) -> Column:
        last = F.element_at(merged, -1)
        return F.when((F.size(merged) > 0) & (span["start"] <= last["end"]), F.concat(
            F.slice(merged, 1, F.size(merged) - 1),
            F.array(F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))),
        )).otherwise(F.concat(merged, F.array(span)))

    spans = F.array_sort(F.concat(a["spans"], b["spans"]))
    return F.struct(
        a["n_words"].alias("n_words"),
        F.aggregate(spans, F.slice(spans, 1, 0), merge).alias("spans"),
        F.array_sort(F.array_union(a["items"], b["items"])).alias("items"),
        F.when(F.coalesce(b["longest"]["n_words"], F.lit(0)) > F.coalesce(a["longest"]["n_words"], F.lit(0)), b["longest"])
        .otherwise(a["longest"]).alias("longest"))


def hit_words(overlap: Column) -> Column:
    """Number of words inside the spans of an overlap."""
    return F.aggregate(overlap["spans"], F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """(doc_id, n_words, n_hit, n_items, items_sha256, contaminated, longest_match) for every row of ``documents``."""
    return with_overlap(documents.select("doc_id", "text"), benchmark, "overlap", window).select(
        "doc_id", "overlap.n_words", hit_words(F.col("overlap")).alias("n_hit"),
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"),
        (F.size("overlap.spans") > 0).alias("contaminated"), F.col("overlap.longest").alias("longest_match"))


def without_benchmark(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``documents``, all columns, without the rows whose text holds a window of a benchmark item."""
    columns = [F.col(f"_row.`{c}`").alias(c) for c in documents.columns]
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("_row"), "text")
    return with_overlap(rows, benchmark, "_overlap", window).where(F.size("_overlap.spans") == 0).select(columns)
