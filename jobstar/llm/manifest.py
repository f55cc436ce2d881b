"""A Merkle manifest of documents: leaf digests, proofs and one root for the whole table.

Each document is a leaf, and every source has a tree over its leaves in doc_id order.  Three neighbours give a parent (the last run
of a level may have fewer).  The sources' roots are the leaves of a last tree, whose root names the whole table.

A tree is built from aligned blocks of 729 nodes.  A block keeps each of its levels as one string of digests in hex, so a parent is
the digest of a fixed-width substring, and a node's siblings are the substrings beside it.  Since 729 is a power of three, a block's
last digest is a node of the full tree, and the blocks' digests are put into blocks again until one is left.  No task
holds more than a block, however large the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstar.llm.staging import running_total, staged

#: Children of a node, levels within a block, and characters of a digest.
FAN, LEVELS, DIGEST = 3, 6, 64
LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(fields: list[Column]) -> Column:
    """SHA-256 over the fields, each as its UTF-8 length, a colon and the value, or ``-`` for NULL."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.when(t.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t))
                             for t in texts]), 256)


def digest(text: Column) -> Column:
    """SHA-256 in hex, as bytes: their substrings are found without counting characters."""
    return F.sha2(text, 256).cast("binary")


def joined(parts: Column) -> Column:
    """An array of byte strings as one."""
    return F.aggregate(parts, F.lit("").cast("binary"), lambda all_, part: F.concat(all_, part))


def parents(level: Column) -> Column:
    """The next level's string."""
    run = FAN * DIGEST
    return F.array_join(F.transform(F.sequence(F.lit(0), F.floor((F.length(level) - 1) / run).cast("int")),
                                    lambda i: F.sha2(F.substring(level, i * run + 1, F.lit(run)), 256)), "").cast("binary")


def in_blocks(nodes: DataFrame) -> DataFrame:
    """(group, block, items, levels, top, alone_top, alone_steps) from (group, place, digest, item), places counting from 0.

    ``top`` is the block's digest if its group has more blocks.  If not, the tree ends at ``alone_top``, after ``alone_steps`` levels.
    """
    size = FAN ** LEVELS
    rows = nodes.groupBy("group", F.floor(F.col("place") / size).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("place", "digest", "item"))).alias("nodes"))
    first = F.array_join(F.transform("nodes", lambda n: n["digest"].cast("string")), "").cast("binary")
    levels = F.aggregate(F.sequence(F.lit(1), F.lit(LEVELS)), F.array(first),
                         lambda levels, _: F.concat(levels, F.array(parents(F.element_at(levels, -1)))))
    steps = F.size(F.filter("levels", lambda level: F.length(level) > DIGEST))
    return staged(rows.select("group", "block", F.transform("nodes", lambda n: n["item"]).alias("items"), levels.alias("levels"))
                  .select("*", F.element_at("levels", -1).alias("top"), F.get("levels", steps).alias("alone_top"),
                          steps.alias("alone_steps")), "merkle-blocks")


def node_paths(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """(group, item, path, root) for every node; ``path`` lists the siblings to its left and right, level by level."""
    def siblings(place: Column, step: Column) -> Column:
        level, at = F.get("levels", step), F.floor(place / F.pow(F.lit(FAN), step)).cast("int")
        within = F.pmod(at, F.lit(FAN)).cast("int")
        return F.struct(F.substring(level, (at - within) * DIGEST + 1, within * DIGEST).alias("left"),
                        F.substring(level, (at + 1) * DIGEST + 1, (FAN - 1 - within) * DIGEST).alias("right"))

    found = F.transform("items", lambda item, place: F.struct(item.alias("item"), F.concat(
        F.transform(F.slice(F.sequence(F.lit(0), F.lit(LEVELS)), F.lit(1), F.col("steps")), lambda step: siblings(place, step)),
        F.col("rest")).alias("path")))
    return blocks.join(above, ["group", "block"]).select("group", "root", F.inline(found))


def above_blocks(blocks: DataFrame) -> DataFrame:
    """(group, block, steps, rest, root): the levels to climb within each block, then the path from its digest to the root."""
    several = staged(blocks.groupBy("group").agg(F.count("*").alias("n")).where("n > 1").select("group"), "merkle-groups")
    none = F.array().cast("array<struct<left:binary,right:binary>>")
    alone = blocks.join(several, "group", "left_anti").select(
        "group", "block", F.col("alone_steps").alias("steps"), none.alias("rest"), F.col("alone_top").alias("root"))
    if several.isEmpty():
        return alone
    higher = in_blocks(blocks.join(several, "group").select(
        "group", F.col("block").alias("place"), F.col("top").alias("digest"), F.col("block").alias("item")))
    return alone.union(node_paths(higher, above_blocks(higher)).select(
        "group", F.col("item").alias("block"), F.lit(LEVELS).alias("steps"), F.col("path").alias("rest"), "root"))


def numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with ``place``, counted from 0 within each group."""
    return running_total(nodes.withColumn("_one", F.lit(1)), "group", order, "_one", "place")


def manifest(documents: DataFrame, presented: str = "text") -> DataFrame:
    """(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified) for every document.

    ``presented`` names the column with the text that a receiver holds and wants to check.  The stored document's proof is folded
    with the presented one's leaf, and ``verified`` says whether that gives the root.  NULLs are part of the leaf.  A source of one document has that leaf as its root.  Rows
    that share a doc_id stand in the order of their leaves.  An empty table gives no rows.
    """
    fields = [F.col(c) for c in LEAF_FIELDS]
    leaves = staged(documents.select(
        "doc_id", F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit(":"), "source")).alias("group"),
        leaf_digest(fields).alias("leaf"), leaf_digest([*fields[:-1], F.col(presented)]).alias("presented")), "leaves")
    blocks = in_blocks(numbered(leaves, ["doc_id", "leaf"]).select(
        "group", "place", F.col("leaf").cast("binary").alias("digest"), F.struct("doc_id", "leaf", "presented").alias("item")))
    above = staged(above_blocks(blocks), "merkle-paths")
    subroots = above.where("block = 0").select(F.lit("all").alias("group"), F.col("group").alias("item"), F.col("root").alias("digest"))
    roots = in_blocks(numbered(subroots, ["item"]))
    top = node_paths(roots, above_blocks(roots)).select(F.col("item").alias("group"), F.col("path").alias("_path"), F.col("root").alias("_root"))
    whole = above.join(top, "group").select("group", "block", "steps", F.concat("rest", "_path").alias("rest"),
                                            F.struct(F.col("root").alias("subroot"), F.col("_root").alias("root")).alias("root"))
    folded = F.aggregate("path", F.col("item.presented").cast("binary"),
                         lambda node, beside: digest(F.concat(beside["left"], node, beside["right"])))
    return node_paths(blocks, whole).select(
        "item.doc_id", "item.leaf", F.col("root.subroot").cast("string").alias("subroot"), F.col("root.root").cast("string").alias("root"),
        F.sha2(joined(F.transform("path", lambda beside: F.concat(beside["left"], beside["right"]))), 256).alias("proof_sha256"),
        folded.cast("string").alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
