"""Document fingerprints by a homomorphic multiset hash of paragraphs.

A fingerprint is a vector of sums modulo 2^32: the number of paragraphs, a checksum, then levels of ``WIDTH`` places each.
A hash deals half of the distinct paragraphs (lines) to the first level, a quarter to the second and so on, and each adds a hashed
value to one place of its level.  Zeros at the end are left out, so short texts have short fingerprints.  The order of
paragraphs has no influence, and a paragraph is inserted or deleted by adding or subtracting its own vector.

The number of places in which two fingerprints differ tells how many paragraphs they do not have in common.  Levels that are
too full to tell are left out of the count, which the emptier levels after them make up for, however long the texts are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobstar.llm.staging import range_number

WIDTH, HEAD, MODULUS = 64, 2, 1 << 32
#: Used places from which a level is too full to tell how many lines it has.
FULL = 48
#: Text bytes that are sorted together to find each document's successor.
RANGE_BYTES = 16_000_000


def evaluated(value: Column, use) -> Column:
    """``use`` of a column that is computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def without_end_zeros(vector: Column) -> Column:
    """A vector up to its last number that is not 0."""
    return evaluated(vector, lambda v: F.slice(v, 1, F.coalesce(F.array_max(
        F.transform(v, lambda x, i: F.when(x != 0, i + 1))), F.lit(0))))


def multiset_hash(text: Column) -> Column:
    """The fingerprint vector of a text's lines as array<long>.  NULL counts as ''."""
    def hashed(line: Column) -> Column:
        return evaluated(F.xxhash64(line, F.lit(0)), lambda h: F.struct(
            evaluated(F.shiftrightunsigned(h, 32).bitwiseOR(F.lit(1 << 32)), lambda bits: F.bit_count(bits.bitwiseAND(-bits) - 1)).alias("level"),
            h.bitwiseAND(F.lit(WIDTH - 1)).alias("place"), F.xxhash64(line, F.lit(1)).alias("value")))

    def total(hashes: Column, value: Callable[[Column], Column]) -> Column:
        return F.aggregate(hashes, F.lit(0).cast("long"), lambda sum_, h: (sum_ + value(h)) % MODULUS)

    def level(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(WIDTH - 1)), lambda place: total(
            hashes, lambda h: F.when(h["place"] == place, F.shiftrightunsigned(h["value"], 32)).otherwise(0)))

    def vector(hashes: Column) -> Column:
        levels = F.transform(F.sequence(F.lit(0), F.array_max(F.transform(hashes, lambda h: h["level"]))),
                             lambda i: evaluated(F.filter(hashes, lambda h: h["level"] == i), level))
        return F.concat(F.array(F.size(hashes).cast("long"), total(hashes, lambda h: h["value"].bitwiseAND(F.lit(MODULUS - 1)))),
                        F.flatten(levels))

    lines = F.split(F.coalesce(text, F.lit("")), "\n", -1)
    return without_end_zeros(evaluated(F.transform(lines, hashed), vector))


def paired(a: Column, b: Column, use: Callable[[Column, Column], Column]) -> Column:
    """``use`` of each two numbers of two vectors."""
    return F.zip_with(a, b, lambda x, y: use(F.coalesce(x, F.lit(0)), F.coalesce(y, F.lit(0))))


def updated(vector: Column, inserted: Column | None = None, deleted: Column | None = None) -> Column:
    """A fingerprint after inserting and deleting the lines of other fingerprints."""
    if inserted is not None:
        vector = paired(vector, inserted, lambda a, b: F.pmod(a + b, F.lit(MODULUS)))
    if deleted is not None:
        vector = paired(vector, deleted, lambda a, b: F.pmod(a - b, F.lit(MODULUS)))
    return without_end_zeros(vector)


def distinct_lines(used: Column) -> Column:
    """Estimated number of distinct lines that use the places marked in ``used``, which starts with the first level."""
    def estimate(used: Column) -> Column:
        def add(later: Column, level: Column) -> Column:
            return evaluated(F.size(F.filter(F.slice(used, level * WIDTH + 1, WIDTH), lambda u: u)), lambda places: F.when(
                places > FULL, later * 2).otherwise(
                    later + F.log(1 - F.least(places, F.lit(FULL)) / WIDTH) / F.log(F.lit(1 - 1 / WIDTH))))

        return F.aggregate(F.sequence(F.floor(F.size(used) / WIDTH).cast("int"), F.lit(0), F.lit(-1)), F.lit(0.0), add)

    return evaluated(used, estimate)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of two texts' distinct lines that both have, from 0 to 1; 1 for equal fingerprints only."""
    def compare(places: Column) -> Column:
        lines = distinct_lines(F.transform(places, lambda p: p["a"] != 0)) + distinct_lines(F.transform(places, lambda p: p["b"] != 0))
        changed = F.greatest(F.lit(1.0), distinct_lines(F.transform(places, lambda p: p["a"] != p["b"])))
        common = F.exists(places, lambda p: (p["a"] == p["b"]) & (p["a"] != 0))
        return F.when(common, F.greatest(F.lit(0.0), 1 - changed / lines)).otherwise(0.0)

    places = paired(a, b, lambda x, y: F.struct(x.alias("a"), y.alias("b")))
    return F.when(a == b, 1.0).otherwise(evaluated(F.slice(places, HEAD + 1, F.greatest(F.size(places) - HEAD, F.lit(0))), compare))


def hexadecimal(vector: Column) -> Column:
    """A fingerprint as text: 8 digits for each number."""
    return F.array_join(F.transform(vector, lambda v: F.lower(F.lpad(F.hex(v), 8, "0"))), "")


def with_next(documents: DataFrame, columns: list[str], range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Add next_<column> from the document with the next smaller doc_id; the smallest is followed by the largest.

    Documents are dealt by ranges of doc_id, so only one copy of the texts is moved.  The first document of each
    range visits the range before it as the successor of that range's last document.  NULL ids come last.
    """
    size = documents.agg(F.sum(F.octet_length("text")), F.max("doc_id")).first()
    parts = max(1, round((size[0] or 0) / range_bytes))
    found = documents.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts + 1)], 100 * parts)).first()[0]
    tops = sorted({*(found or []), size[1]} - {None})
    own = range_number(F.col("doc_id"), tops)
    home = F.struct(own.alias("range"), F.lit(False).alias("guest"))
    visit = F.struct(((own + 1) % max(1, len(tops))).alias("range"), F.lit(True).alias("guest"))
    leads = F.col("doc_id") == F.get(F.array(*map(F.lit, tops)), own) if tops else F.lit(False)
    dealt = documents.withColumn("_place", F.explode(F.when(leads, F.array(home, visit)).otherwise(F.array(home))))
    order = Window.partitionBy("_place.range").orderBy(
        F.col("_place.guest"), F.col("doc_id").desc_nulls_last(), F.xxhash64("text"))
    return (dealt.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
            .where(~F.col("_place.guest")).drop("_place"))


def edited_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprints of every text of ``documents`` (doc_id, text), of an edited version and of the next document.

    The edit replaces the second half of the text, rounded down, by as many characters from the start of the next document in
    descending doc_id order (the first follows the last).  Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next.  NULL counts as an empty text.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    hashed = texts.withColumn("vector", multiset_hash(F.col("text")))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = with_next(hashed, ["text", "vector"]).select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), "vector", "next_vector",
        F.concat(F.left("text", F.length("text") - half), F.left("next_text", half)).alias("edited"))
    compared = edited.withColumn("edited_vector", multiset_hash(F.col("edited")))
    return compared.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), hexadecimal(F.col("vector")).alias("fingerprint"),
        hexadecimal(F.col("edited_vector")).alias("edited_fingerprint"),
        likeness(F.col("vector"), F.col("edited_vector")).alias("near_edited"),
        likeness(F.col("vector"), F.col("next_vector")).alias("near_next"))
