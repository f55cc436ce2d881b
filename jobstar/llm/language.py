"""Language identification with error-correcting output codes.

Each language has a codeword of bits.  For every bit, a logistic classifier over hashed character n-grams predicts whether a text's
language has it set.  The predicted language is the one whose codeword costs the least logistic loss, so a wrong bit can
be outvoted by the others.  A text whose two best languages are almost as likely is flagged as ambiguous.

The classifiers are fitted on a bounded sample of labelled documents; predictions read whole texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

#: Documents per language that the classifiers are fitted on, about.
SAMPLE = 500
#: Hashed n-gram features, a power of two.
FEATURES = 4096
#: Texts whose features are spread out at once while the classifiers are fitted.
FIT_BLOCK = 128
#: Likelihood of the second-best language, relative to the best, from which a text is ambiguous.
AMBIGUOUS = 0.5
#: Bytes of letters and the spaces between words, as far as a byte tells.
LETTERS = np.array([b == 32 or 97 <= b <= 122 or b >= 128 for b in range(256)])
#: Letter triples by which every text is taken to be familiar at first, so that a few odd ones do not condemn a short text.
TRUSTED = 5
#: Prediction for texts without letters.
UNKNOWN = "und"


def features(text: str) -> np.ndarray:
    """Shares of hashed n-grams of one to three bytes, with unit length."""
    data = np.frombuffer(f" {' '.join(text.lower().split())} ".encode(), np.uint8).astype(np.uint32)
    pairs = data[:-1] * 257 + data[1:]
    grams = np.concatenate((data, pairs * 7 + 1, (pairs[:-1] * 263 + data[2:]) * 11 + 2)) * np.uint32(2654435761) >> np.uint32(20)
    counts = np.sqrt(np.bincount(grams % FEATURES, minlength=FEATURES)).astype(np.float32)
    return counts / np.linalg.norm(counts)


def codewords(languages: int) -> np.ndarray:
    """A row of -1 and 1 for each language: all ways to split up to 6 languages in two, else random ones."""
    if languages <= 6:
        splits = [(1, *bits) for bits in product((1, -1), repeat=max(0, languages - 1)) if -1 in bits]
        return np.array(splits, np.float32).reshape(len(splits), languages).T
    draw = np.random.default_rng(0)
    return np.where(np.argsort(draw.random((16 + 4 * languages.bit_length(), languages)), axis=1) < languages // 2, 1, -1).astype(np.float32).T


@dataclass
class LanguageModel:
    """Weights of the bit classifiers, and the codeword of each language."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, texts: list[str], labels: list[str], steps: int = 100, rate: float = 20.0) -> LanguageModel:
        """Fit on texts and on a few words from each, so that short texts are known too.

        Only the features that a text has are kept, and a block of texts at a time is spread out, so that the sample takes
        little memory.
        """
        languages = sorted(set(labels))
        codes = codewords(len(languages))
        draw, rows = np.random.default_rng(0), []
        for text in texts:
            words = text.split()
            start = draw.integers(max(1, len(words) - 4))
            for part in (features(text), features(" ".join(words[start:start + 4]))):
                used = np.flatnonzero(part)
                rows.append((used.astype(np.uint16), part[used]))
        weights = np.zeros((FEATURES, codes.shape[1]), np.float32)
        if not rows or not codes.shape[1]:
            return cls(languages, codes, weights)
        number = np.repeat([languages.index(label) for label in labels], 2)
        y, share = codes[number], 1 / np.bincount(number)[number][:, None] / len(languages)
        for _ in range(steps):
            slope = np.zeros(weights.shape)
            for first in range(0, len(rows), FIT_BLOCK):
                block = slice(first, first + FIT_BLOCK)
                x = np.zeros((len(rows[block]), FEATURES), np.float32)
                for row, (used, values) in zip(x, rows[block], strict=True):
                    row[used] = values
                slope += x.T @ (share[block] * y[block] / (1 + np.exp(np.clip(y[block] * (x @ weights), -30, 30))))
            weights += rate * slope.astype(np.float32) - 1e-4 * weights
        return cls(languages, codes, weights)

    def predict(self, text: str) -> tuple[str, float, bool]:
        """Language, its likelihood from 0 to 1, and whether another is almost as likely."""
        if not self.languages:
            return UNKNOWN, 0.0, True
        loss = np.logaddexp(0, -self.codes * (features(text) @ self.weights)).sum(1)
        likely = np.exp(loss.min() - loss)
        best, second = int(np.argmax(likely)), np.sort(likely)[-2] if len(likely) > 1 else 0.0
        return self.languages[best], float(1 / likely.sum()), bool(second >= AMBIGUOUS)


def letter_triples(text: str) -> np.ndarray:
    """Numbers of all three bytes in a row that belong to words."""
    data = np.frombuffer(f" {' '.join(text.lower().split())} ".encode(), np.uint8)
    letters = LETTERS[data]
    triples = data[:-2].astype(np.uint32) << 16 | data[1:-1].astype(np.uint32) << 8 | data[2:]
    return triples[letters[:-2] & letters[1:-1] & letters[2:]]


@dataclass
class KnownTriples:
    """The letter triples of a language, and the share of them that a text in this language has at least."""

    seen: np.ndarray
    limit: float

    @classmethod
    def learn(cls, texts: list[str]) -> KnownTriples:
        """Learn triples from two thirds of the texts.  The limit is half of the lowest share among the others."""
        seen = np.zeros(1 << 24, bool)
        for i, text in enumerate(texts):
            if i % 3 or len(texts) < 3:
                seen[letter_triples(text)] = True
        known = cls(np.packbits(seen, bitorder="little"), 0.0)
        known.limit = min((known.share(t) / 2 for t in texts[::3]), default=np.inf)
        return known

    def share(self, text: str) -> float:
        triples = letter_triples(text)
        known = self.seen[triples >> 3] >> (triples & 7).astype(np.uint8) & 1
        return float((known.sum() + TRUSTED) / (len(triples) + TRUSTED))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: a third of all, by its id's checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def labelled_sample(documents: DataFrame, sample: int = SAMPLE) -> list[Row]:
    """About ``sample`` documents per language of those with a label and letters that are not held out, by doc_id."""
    labelled = documents.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    shares = {r["lang"]: sample / r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not shares:
        return []
    share = F.element_at(F.create_map(*[F.lit(v) for pair in shares.items() for v in pair]), F.col("lang"))
    draw = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 20)) / (1 << 20)
    rows = labelled.where((draw < share) & F.col("text").rlike(r"\p{L}")).select("text", "lang", "doc_id").collect()
    return sorted(rows, key=lambda r: r["doc_id"])


def learned_model(documents: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """The model from a sample of the labelled documents."""
    rows = labelled_sample(documents, sample)
    return LanguageModel.fit([r["text"] for r in rows], [r["lang"] for r in rows])


def with_language(documents: DataFrame, name: str, sample: int = SAMPLE) -> DataFrame:
    """Add a struct column ``name`` (lang_pred, score, ambiguous) to ``documents`` (doc_id, text, lang).

    A text that is NULL or has no letter gets the language ``und`` with score 0.
    """
    model = documents.sparkSession.sparkContext.broadcast(learned_model(documents, sample))
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("ambiguous", pa.bool_())])

    @F.arrow_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: pa.Array) -> pa.Array:
        rows = (model.value.predict(t.as_py() or "") for t in texts)
        return pa.array([dict(zip(kind.names, row, strict=True)) for row in rows], kind)

    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
    return documents.withColumn(name, F.when(F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)), predict("text")).otherwise(unknown))


def languages(documents: DataFrame) -> DataFrame:
    """(doc_id, held_out, lang_pred, score, ambiguous) for every row of ``documents`` (doc_id, text, lang)."""
    return with_language(documents.select("doc_id", "text", "lang"), "_language").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "_language.*")


def in_known_language(documents: DataFrame) -> DataFrame:
    """``documents``, all columns, without texts in no known language: those without letters, and those that look unlike it.

    Known are the languages of labelled documents.  The classifiers always name one of them, so a text must also consist mostly of
    letter triples that are familiar in the language predicted for it.  For an ambiguous text, which may mix languages, triples of any
    known language count.
    """
    rows = labelled_sample(documents)
    texts: dict[str, list[str]] = {}
    for row in rows:
        texts.setdefault(row["lang"], []).append(row["text"])
    known = {lang: KnownTriples.learn(of_lang) for lang, of_lang in texts.items()}
    every = np.bitwise_or.reduce([k.seen for k in known.values()]) if known else None
    classifier = LanguageModel.fit([r["text"] for r in rows], [r["lang"] for r in rows])
    model = documents.sparkSession.sparkContext.broadcast((classifier, known, every))

    def recognised(text: str) -> bool:
        classifier, known, every = model.value
        language, _, ambiguous = classifier.predict(text)
        if language not in known:
            return False
        expected = known[language]
        return (KnownTriples(every, expected.limit) if ambiguous else expected).share(text) >= expected.limit

    @F.arrow_udf("boolean")
    def keep(texts: pa.Array) -> pa.Array:
        return pa.array([recognised(t.as_py() or "") for t in texts], pa.bool_())

    return documents.where(F.col("text").rlike(r"\p{L}")).where(keep("text"))
