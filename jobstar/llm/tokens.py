"""Token ids of whole texts, with a cache of word pieces.

A byte-level tokenizer that splits texts before merging bytes never merges across those splits.  Texts are therefore cut at
places where it always splits: before a space that follows no white space, before common punctuation that follows a letter, and after a line end
before a letter if no white space precedes that line end.  Each distinct piece is encoded once by the tokenizer; a text's ids are those of its pieces.  Texts
that contain an added token of the vocabulary, such as an end mark, are not cut.  Any other tokenizer gets the whole texts.
"""

from __future__ import annotations

import json
import os
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Pieces that a worker remembers from its last texts, and as many from those before.
REMEMBERED = 300_000
#: Pieces that the tokenizer gets as one text, a line each, which costs it less than a text each.
LINES = 64


def byte_class(characters: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(characters)] = True
    return out


SPACES = byte_class(bytes([*range(9, 14), *range(28, 33)]))
ASCII_LETTERS = byte_class(bytes([*range(65, 91), *range(97, 123)]))
SOLID = byte_class(bytes(range(128))) & ~SPACES
PUNCTUATION = byte_class(b",.;:!?|)")


def split_places(text: np.ndarray) -> np.ndarray:
    """Whether UTF-8 text can be cut before each byte."""
    latin = np.append(False, text[:-1] == 0xC3)  # second byte of À to ÿ, which are letters but for × and ÷
    solid = SOLID[text] | latin
    letter = ASCII_LETTERS[text] | (latin & (text != 0x97) & (text != 0xB7))
    cut = np.ones(len(text), bool)
    cut[1:] = (solid[:-1] & (text[1:] == 32)) | (letter[:-1] & PUNCTUATION[text[1:]])
    cut[2:] |= solid[:-2] & (text[1:-1] == 10) & ASCII_LETTERS[text[2:]]
    return cut


class Encoder:
    """Encodes texts with a tokenizer file of the ``tokenizers`` library.  Adds no special tokens, but keeps those that a text spells out."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.size = self.tokenizer.get_vocab_size()
        parts = json.loads(self.tokenizer.to_str())
        before = parts["pre_tokenizer"] or {}
        self.splits = (before.get("type") == "ByteLevel" and before.get("use_regex", True)
                       and not before.get("add_prefix_space") and parts["normalizer"] is None)
        self.added = [t["content"] for t in parts["added_tokens"]]
        self.known: dict[bytes, bytes] = {}
        self.known_before: dict[bytes, bytes] = {}
        self.line_end = self.ids_one_by_one([b"\n"])[0]

    def ids_one_by_one(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text, as the bytes of 32-bit numbers."""
        encoded = self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in encoded]

    def fits_line(self, piece: bytes) -> bool:
        """Whether line ends around a piece are always split off: no line end, outer white space or added token in it."""
        text = piece.decode()
        solid = text.strip()
        return bool(solid) and solid == text.removeprefix(" ") and "\n" not in solid and not any(t in text for t in self.added)

    def learn(self, pieces: list[bytes]) -> None:
        """Encode new pieces.  Those that fit a line share texts, since the line ends between them have one id each."""
        lines = [p for p in pieces if self.fits_line(p)] if self.splits and len(self.line_end) == 4 else []
        end = int.from_bytes(self.line_end, "little")
        for first in range(0, len(lines), LINES * LINES):
            some = lines[first:first + LINES * LINES]
            joined = b"".join(self.ids_one_by_one([b"\n".join([*some[i:i + LINES], b""]) for i in range(0, len(some), LINES)]))
            ends = (np.flatnonzero(np.frombuffer(joined, "<u4") == end) * 4).tolist()
            self.known.update((p, joined[a:b]) for p, a, b in zip(some, [0, *(e + 4 for e in ends[:-1])], ends, strict=True))
        others = [p for p in pieces if p not in self.known]
        self.known.update(zip(others, self.ids_one_by_one(others), strict=True))

    def ids_of(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each distinct piece, from memory where possible."""
        if len(self.known) > REMEMBERED:
            self.known, self.known_before = {}, self.known
        known, before = self.known, self.known_before
        new = [p for p in pieces if p not in known]
        if before:
            known.update((p, before[p]) for p in new if p in before)
            new = [p for p in new if p not in before]
        self.learn(new)
        return [known[p] for p in pieces]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a batch of texts (large_string), and where each text's ids start and the last ones end."""
        texts = texts.fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        cut = split_places(data) if self.splits else np.zeros(len(data), bool)
        for token in self.added if self.splits else []:
            for i in np.flatnonzero(pc.match_substring(texts, token)):
                cut[offsets[i]:offsets[i + 1]] = False
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [
            None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]).dictionary_encode()
        distinct = self.ids_of(pieces.dictionary.to_pylist())
        lengths = np.fromiter(map(len, distinct), np.int64, len(distinct)) // 4
        codes = pieces.indices.to_numpy()
        taken = lengths[codes]
        ends = np.cumsum(taken)
        shift = (np.cumsum(lengths) - lengths)[codes] - (ends - taken)
        flat = np.frombuffer(b"".join(distinct), "<u4")[np.arange(ends[-1]) + np.repeat(shift, taken)]
        return flat, np.append(0, ends)[np.searchsorted(starts, offsets)]


@cache
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file."""
    return Encoder(path)
