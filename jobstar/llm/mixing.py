"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix has a fixed number of blocks of equally many words.  Each block goes to the source with the highest quotient
target / (2 * blocks so far + 1).  The outcome is that of dividing all targets by one common divisor and rounding, so the divisor is searched
for instead of awarding blocks one by one; sources whose quotients are equal at the end get their last blocks in source order.

Within a source, documents stand in a seeded random order.  The quota takes whole passes over that sequence and
then its first blocks, so at most one document per source is taken in part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstar.llm.staging import running_total, staged

#: Words in a block.
BLOCK_WORDS = 8
#: Divisors tried in one pass over the sources.
DIVISORS = 64


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def quota(target: Column, divisor: Column | float) -> Column:
    """Blocks of a source whose quotients down to half the divisor win."""
    return F.floor(target / divisor + 0.5).cast("long")


def apportioned(targets: DataFrame, block_words: int) -> DataFrame:
    """``targets`` (source_no, target, ...) with ``blocks``: the sources' shares of all targets' blocks, by highest quotients."""
    total, most, sources = targets.agg(F.sum("target"), F.max("target"), F.count("*")).first()
    blocks = round((total or 0) / block_words)
    if not blocks:
        return targets.withColumn("blocks", F.lit(0).cast("long"))
    low, high = total / (blocks + sources), 2 * most + 1  # too many blocks (or just enough), and none
    for _ in range(12):
        tried = [low + (high - low) * i / DIVISORS for i in range(DIVISORS + 1)]
        given = targets.agg(F.array(*[F.sum(quota(F.col("target"), d)) for d in tried])).first()[0]
        last = max(i for i, n in enumerate(given) if n >= blocks)
        low, high, exact = tried[last], tried[min(last + 1, DIVISORS)], given[last] == blocks
        if exact or high - low < low * 1e-13:
            break
    if exact:
        return targets.withColumn("blocks", quota(F.col("target"), low))
    sure = quota(F.col("target"), high)
    ties = targets.select("source_no", F.explode(F.sequence(sure, quota(F.col("target"), low))).alias("n")).join(
        targets.select("source_no", "target", sure.alias("sure")), "source_no").where("n > sure")
    order = running_total(ties.select("source_no", F.lit(0).alias("_all"), F.lit(1).alias("_one"), (-F.col("target") / (2 * F.col("n") - 1)).alias("_fall")),
                          "_all", ["_fall", "source_no"], "_one", "before")
    won = order.where(F.col("before") < blocks - given[last + 1]).groupBy("source_no").agg(F.count("*").alias("_won"))
    return targets.join(won, "source_no", "left").withColumn("blocks", sure + F.coalesce("_won", F.lit(0))).drop("_won")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """(source, source_no, source_size, target) from (source, source_size).

    Sources in code point order, NULL last, weigh ``weights`` in turn.  Together the targets make ``share`` times all
    sizes.  None exceeds ``most`` times its source's size; what is cut off goes to the others by weight.
    """
    numbered = running_total(
        sizes.select("source", "source_size", F.lit(0).alias("_all"), F.lit(1).alias("_one"),
                     F.when(F.col("source").isNull(), 1).otherwise(0).alias("_last")),
        "_all", ["_last", "source"], "_one", "source_no")
    table = staged(numbered.select(
        "source", "source_no", "source_size", (F.lit(float(most)) * F.col("source_size")).alias("_most"),
        F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod("source_no", F.lit(len(weights))).cast("int")).alias("_weight")),
        "sources")
    level = 0.0
    while True:
        full = F.col("_most") <= level * F.col("_weight")
        total, held, weight = table.agg(F.sum("source_size") * share, F.sum(F.when(full, F.col("_most"))),
                                        F.sum(F.when(~full, F.col("_weight")))).first()
        if not weight or (raised := (total - (held or 0)) / weight) <= level:
            break
        level = raised
    return table.select("source", "source_no", "source_size", F.least(F.col("_most"), level * F.col("_weight")).alias("target"))


def draw(seed: int) -> Column:
    """A document's place in the random order of its source."""
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def placed_documents(documents: DataFrame, weights: Sequence[float], share: float, most: float, block_words: int, seed: int) -> DataFrame:
    """Every document with its source's figures, ``passes`` over the source, and ``part``, the words taken after them."""
    sized = staged(documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), draw(seed).alias("draw")), "sizes")
    targets = staged(apportioned(source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most), block_words), "quotas")
    placed = running_total(
        sized.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source"),
        "source_no", ["draw", "doc_id"], "size", "before")
    words = F.least(F.col("blocks") * block_words, F.floor(most * F.col("source_size")))
    passes = F.floor(words / F.greatest("source_size", F.lit(1)))
    rest = words - passes * F.col("source_size")
    return placed.withColumns({"passes": passes, "part": F.least("size", F.greatest(rest - F.col("before"), F.lit(0)))})


def mix(documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2,
        block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every row of ``documents`` (doc_id, source, text).

    ``size`` is the document's words, ``target`` its source's share of the mix, ``taken`` the words the mix takes from the
    document, repeats counted.  An empty document gives none.  The same input and seed give the same mix.
    """
    return placed_documents(documents, weights, share, most, block_words, seed).select(
        "doc_id", "size", "source_size", "target", (F.col("passes") * F.col("size") + F.col("part")).cast("long").alias("taken"))


def mixed_documents(documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2,
                    block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """The mix itself, with the columns of ``documents``: a row per pass, and one text per source cut where its quota ends.

    Texts without words leave the mix.  Whether a document is taken follows from its place in the random order and from where
    the source's last pass ends, so the texts are joined to one row per source and need not be moved.
    """
    placed = placed_documents(documents, weights, share, most, block_words, seed)
    kept = F.when(F.col("part") < F.col("size"), F.col("part")).cast("long")  # NULL: the whole text
    last = F.max(F.when(F.col("part") > 0, F.struct(F.struct("draw", "doc_id").alias("place"), kept.alias("kept")))).alias("_last")
    ends = staged(placed.groupBy(F.col("source").alias("_source")).agg(F.max("passes").cast("int").alias("_passes"), last), "source-ends")
    place = F.struct(draw(seed).alias("draw"), F.col("doc_id"))
    whole, end = F.array(F.lit(None).cast("long")), F.col("_last.place")
    parts = F.concat(F.flatten(F.array_repeat(whole, F.col("_passes"))),
                     F.when(place < end, whole).when(place == end, F.array("_last.kept")).otherwise(F.slice(whole, 1, 0)))
    drawn = (documents.where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
             .join(ends, F.col("source").eqNullSafe(F.col("_source"))).withColumn("_words", F.explode(parts)))
    start = F.expr(r"regexp_extract(text, concat('^(?:[\\x20\\x09-\\x0D]*+[^\\x20\\x09-\\x0D]++){', _words, '}+'), 0)")
    out = drawn.withColumn("text", F.when(F.col("_words").isNull(), F.col("text")).otherwise(start))
    if "n_chars" in documents.columns:
        out = out.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return out.select(documents.columns)
