"""Merkle manifest of a table: one root hash, and per row the proof that it belongs.

Rows are leaves of one tree per source; the sources' roots are leaves of the top tree. A level
is built by a slot pivot: conditional aggregates spread the children of each parent
into ``fanout`` columns, and their concatenation is hashed. Proofs come back down the same
tables: a row of children is unfolded, and each child keeps the columns other than its own.
So only the children's hashes are shuffled, never texts, and a large source is
spread over many parents from the first level on.

H below is the lower-case hex SHA-256 of its inputs one after the other, hashes as hex text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import stored

FANOUT = 16
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_hash(values: list[Column]) -> Column:
    """H of a row's values, each as byte count, colon and UTF-8 text, or ``-`` if null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts]), 256)


def numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``, each row's position in its ``tree`` from 0 in the given order, and ``width``, the tree's size.

    The table is sorted by ranges; counts per tree and range turn positions inside a range
    into positions in the tree, so no task holds a whole tree.
    """
    ranged = stored(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                    .withColumn("range", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()), "ranged")
    counts = ranged.groupBy("tree", "range").agg(F.count(F.lit(1)).alias("rows"), F.min("row").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("rows").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = counts.select("tree", "range", (before - F.col("first")).alias("offset"), F.sum("rows").over(tree).alias("width"))
    return (ranged.join(offsets, ["tree", "range"]).withColumn("place", F.col("row") + F.col("offset"))
            .drop("range", "row", "offset"))


def levels_of(nodes: DataFrame, payload: list[str], fanout: int = FANOUT) -> list[DataFrame]:
    """The parents of every level, from the lowest to the trees' roots.

    ``nodes``: tree, place, width, hash and ``payload`` columns that stay with the lowest
    children. A tree that is down to one node keeps it, unhashed, until the largest tree is done.
    """
    widest, levels = nodes.agg(F.max("width")).first()[0] or 0, []
    while not levels or widest > 1:
        slot = F.col("place") % fanout
        child = F.struct("hash", *(payload if not levels else []))
        spread = nodes.groupBy("tree", F.floor(F.col("place") / fanout).alias("place")).agg(
            F.max("width").alias("children"), *[F.max(F.when(slot == i, child)).alias(f"slot_{i}") for i in range(fanout)])
        slots = [F.col(f"slot_{i}.hash") for i in range(fanout)]
        hashed = F.when(F.col("children") == 1, slots[0]).otherwise(F.sha2(F.concat_ws("", *slots), 256))
        nodes = stored(spread.withColumn("hash", hashed).withColumn("width", F.ceil(F.col("children") / fanout)), "hashes")
        levels.append(nodes)
        widest = -(-widest // fanout)
    return levels


def proofs_of(levels: list[DataFrame], above: DataFrame, keep: list[str], fanout: int = FANOUT) -> DataFrame:
    """The lowest children with their ``path``: per level, the text of the siblings before and behind.

    ``above``: tree, path and ``keep`` columns, one row per tree, for what lies above its root.
    """
    above = above.withColumn("place", F.lit(0).cast("long"))
    for parents in reversed(levels):
        slots = F.array(*[F.col(f"slot_{i}") for i in range(fanout)])
        unfolded = (parents.join(above, ["tree", "place"])
                    .select("tree", "place", "children", "path", *keep, F.transform(slots, lambda child: child["hash"]).alias("hashes"),
                            F.posexplode(slots).alias("slot", "child")).where("child is not null"))
        siblings = F.struct(F.array_join(F.slice("hashes", F.lit(1), F.col("slot")), "").alias("before"),
                            F.array_join(F.slice("hashes", F.col("slot") + 2, F.lit(fanout)), "").alias("behind"))
        path = F.when(F.col("children") == 1, F.col("path")).otherwise(F.concat(F.array(siblings), F.col("path")))
        above = unfolded.select("tree", (F.col("place") * fanout + F.col("slot")).alias("place"), *keep, path.alias("path"), "child")
        if parents is not levels[0]:
            above = above.drop("child")
    return above.select("tree", "path", *keep, "child.*")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings give."""
    return F.aggregate(path, leaf, lambda hashed, step: F.sha2(F.concat(step["before"], hashed, step["behind"]), 256))


def merkle_manifest(documents: DataFrame, columns: tuple[str, ...] = COLUMNS, presented: dict[str, Column] | None = None,
                    id_column: str = "doc_id", source_column: str = "source", fanout: int = FANOUT) -> DataFrame:
    """Per row ``doc_id``, ``leaf``, ``subroot``, ``root``, ``path``, ``folded_root`` and ``verified``.

    Leaves are ordered by id in each source, null ids first and rows with equal ids by leaf;
    every ``fanout`` consecutive nodes become their H until one is left, the source's
    ``subroot``. Subroots, in the order of their sources (null first), become ``root`` likewise. ``path`` holds
    the siblings' hashes before and behind a node, from the leaf to the root.

    ``presented`` gives, by column name, the values that someone shows later; ``folded_root`` is
    computed from them and the path, and ``verified`` tells whether it equals ``root``. An
    empty table has no rows and so no root. Columns outside ``columns`` are ignored.
    """
    shown = [(presented or {}).get(name, F.col(name)) for name in columns]
    source = F.col(source_column).cast("string")
    leaves = documents.select(F.coalesce(F.concat(F.lit("="), source), F.lit("-")).alias("tree"), F.col(id_column).alias("doc_id"),
                              leaf_hash([F.col(name) for name in columns]).alias("hash"), leaf_hash(shown).alias("shown"))
    levels = levels_of(numbered(stored(leaves, "leaves"), ["doc_id", "hash", "shown"]), ["doc_id", "shown"], fanout)
    subroots = levels[-1].select(F.lit("top").alias("tree"), F.col("tree").alias("source"), "hash")
    top = levels_of(numbered(subroots, ["source"]), ["source"], fanout)
    steps = F.array().cast("array<struct<before:string,behind:string>>")
    above = proofs_of(top, top[-1].select("tree", F.col("hash").alias("root"), steps.alias("path")), ["root"], fanout)
    above = above.select(F.col("source").alias("tree"), F.col("hash").alias("subroot"), "root", "path")
    rows = proofs_of(levels, above, ["subroot", "root"], fanout)
    return (rows.select("doc_id", F.col("hash").alias("leaf"), "subroot", "root", "path", folded(F.col("shown"), F.col("path")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
