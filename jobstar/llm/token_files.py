"""Corpora as files of compressed token ids.

Documents are tokenized in doc_id order, each followed by an end id, and gathered into groups of a few million ids.  A group has one
table of token frequencies, shared by its blocks, which are coded independently with a range asymmetric numeral system:
``LANES`` coders take turns over a block's ids.  Every ``STEPS`` turns the file keeps a checkpoint: the coders' states, the place in
the coded words and a checksum of the ids up to the next one.  A reader can start at any checkpoint, and decodes all stretches
of a block side by side.

The files are Parquet with a row for each group, so groups are read in parallel and nothing larger than a group is held in memory.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobstar.llm.tokens import encoder

#: Ids after which a group ends, with the document that holds the last of them, and ids in a block.
GROUP_IDS, BLOCK_IDS = 1 << 22, 1 << 19
#: Documents that are tokenized together.
BATCH_ROWS = 1000
#: Coders of a block, and turns between checkpoints.
LANES, STEPS = 1024, 128
#: A group's frequencies are scaled to make this power of two together.
SCALE_BITS = 20
#: Coder states stay at or above this bound and move 32 bits at a time.
LOW = np.uint64(1 << 31)

FILE_SCHEMA = ("part int, number int, doc_ids array<long>, lengths array<long>, n_ids long, frequencies binary, "
               "blocks array<struct<n_ids:long,words:binary,states:binary,places:array<long>,checksums:array<long>>>")
BLOCK = pa.struct([("n_ids", pa.int64()), ("words", pa.binary()), ("states", pa.binary()), ("places", pa.list_(pa.int64())),
                   ("checksums", pa.list_(pa.int64()))])
GROUP = pa.schema([("part", pa.int32()), ("number", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                   ("n_ids", pa.int64()), ("frequencies", pa.binary()), ("blocks", pa.list_(BLOCK))])


def scaled_frequencies(ids: np.ndarray) -> np.ndarray:
    """How often each token occurs, scaled to 2^SCALE_BITS in all and at least 1 for every token that occurs."""
    counts = np.bincount(ids)
    used = counts > 0
    spare = (1 << SCALE_BITS) - int(used.sum())
    scaled = np.where(used, 1 + np.floor(counts * (spare / len(ids))), 0).astype(np.int64)
    scaled[np.argmax(scaled)] += (1 << SCALE_BITS) - scaled.sum()
    return scaled.astype(np.uint64)


def checksums(ids: np.ndarray) -> list[int]:
    """CRC-32 of the ids between checkpoints, as little-endian 32-bit numbers."""
    stretch = LANES * STEPS
    return [zlib.crc32(ids[i:i + stretch].astype("<u4").tobytes()) for i in range(0, len(ids), stretch)]


class Coder:
    """Codes blocks of ids under fixed frequencies."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies
        self.starts = np.cumsum(frequencies) - frequencies
        self.tokens = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies.astype(np.int64))

    def encode(self, ids: np.ndarray) -> dict:
        """A block: its coded words, and states, places and checksums of its checkpoints."""
        turns = -(-len(ids) // LANES)
        rows = np.resize(ids, turns * LANES).reshape(turns, LANES)  # the last turn is filled up with ids from the start
        state, words, sizes, states = np.full(LANES, LOW), [], np.zeros(turns, np.int64), []
        for turn in reversed(range(turns)):
            frequency = self.frequencies[rows[turn]]
            full = state >= frequency << np.uint64(63 - SCALE_BITS)
            words.append(state[full].astype(np.uint32))
            sizes[turn] = len(words[-1])
            state = np.where(full, state >> np.uint64(32), state)
            quotient = state // frequency
            state = (quotient << np.uint64(SCALE_BITS)) + (state - quotient * frequency) + self.starts[rows[turn]]
            if turn % STEPS == 0:
                states.append(state)
        return {"n_ids": len(ids), "words": b"".join(w.tobytes() for w in reversed(words)),
                "states": b"".join(s.tobytes() for s in reversed(states)),
                "places": (np.cumsum(sizes) - sizes)[::STEPS].tolist(), "checksums": checksums(ids)}

    def decode(self, block: dict) -> np.ndarray:
        """The ids of a block, or from some checkpoint on if the lists and ``n_ids`` start there."""
        coded = np.append(np.frombuffer(block["words"], np.uint32), np.zeros(1, np.uint32)).astype(np.uint64)
        state = np.frombuffer(block["states"], np.uint64).reshape(-1, LANES)
        place = np.array(block["places"], np.int64)
        out = np.empty((len(place), STEPS, LANES), np.uint32)
        last_turns = -(-(block["n_ids"] - (len(place) - 1) * LANES * STEPS) // LANES)
        for turn in range(STEPS):
            if turn == last_turns:  # the last stretch is shorter
                state, place = state[:-1], place[:-1]
            if not len(place):
                break
            slot = state & np.uint64((1 << SCALE_BITS) - 1)
            token = self.tokens[slot]
            out[:len(place), turn] = token
            state = self.frequencies[token] * (state >> np.uint64(SCALE_BITS)) + slot - self.starts[token]
            empty = state < LOW
            taken = np.cumsum(empty, axis=1)
            more = coded[np.minimum(place[:, None] + taken - 1, len(coded) - 1)]
            state = np.where(empty, state << np.uint64(32) | more, state)
            place = place + taken[:, -1]
        ids = out.reshape(-1)[:block["n_ids"]]
        if checksums(ids) != block["checksums"]:
            raise ValueError("a block of token ids does not match its checksums")
        return ids


def coded_group(doc_ids: list, lengths: list[int], ids: np.ndarray) -> dict:
    """The file's row for consecutive documents."""
    frequencies = scaled_frequencies(ids)
    coder = Coder(frequencies)
    return {"doc_ids": doc_ids, "lengths": lengths, "n_ids": len(ids),
            "frequencies": zlib.compress(frequencies.astype("<u4").tobytes(), 1),
            "blocks": [coder.encode(ids[i:i + BLOCK_IDS]) for i in range(0, len(ids), BLOCK_IDS)]}


def decoded_ids(group: dict) -> np.ndarray:
    """The ids of a file's row."""
    coder = Coder(np.frombuffer(zlib.decompress(group["frequencies"]), "<u4").astype(np.uint64))
    return np.concatenate([coder.decode(block) for block in group["blocks"]])


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int = 0, group_ids: int = GROUP_IDS) -> None:
    """Write the token ids of ``documents`` (doc_id, text) to ``path``, which must not exist, in ascending doc_id order.

    A NULL text has only the end id.  Rows that share a doc_id follow each other; NULL ids come first.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, doc_ids, lengths, held, n_held = TaskContext.get().partitionId(), 0, [], [], [], 0

        def group() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"part": part, "number": number} | coded_group(doc_ids, lengths, np.concatenate(held))], GROUP)

        for whole in batches:
            for start in range(0, len(whole), BATCH_ROWS):
                batch = whole.slice(start, BATCH_ROWS)
                ids, places = encoder(tokenizer).encode(batch["text"].cast(pa.large_string()))
                for i, doc_id in enumerate(batch["doc_id"].to_pylist()):
                    held.append(np.append(ids[places[i]:places[i + 1]], np.uint32(end_id)))
                    doc_ids.append(doc_id)
                    lengths.append(len(held[-1]))
                    n_held += len(held[-1])
                    if n_held >= group_ids:
                        yield group()
                        number, doc_ids, lengths, held, n_held = number + 1, [], [], [], 0
        if held:
            yield group()

    (documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, FILE_SCHEMA).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in token files, from the decoded ids.

    ``start`` counts the ids of all documents before it.  A block that fails its checksums raises an error.
    """
    groups = spark.read.schema(FILE_SCHEMA).parquet(path)
    columns = {"part": pa.int32(), "number": pa.int32(), "doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64(),
               "ids_crc32": pa.int64()}

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                group = batch.slice(i, 1).to_pylist()[0]
                ends = np.cumsum(group["lengths"])
                crcs = [zlib.crc32(d.astype("<u4").tobytes()) for d in np.split(decoded_ids(group), ends[:-1])]
                values = ([group["part"]] * len(ends), [group["number"]] * len(ends), group["doc_ids"], ends - group["lengths"],
                          group["lengths"], crcs)
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, columns.values(), strict=True)], list(columns))

    earlier = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    before = groups.select("part", "number", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("_before"))
    decoded = groups.mapInArrow(decode, "part int, number int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return decoded.join(before, ["part", "number"]).select(
        "doc_id", (F.col("start") + F.col("_before")).alias("start"), "n_tokens", "ids_crc32")
