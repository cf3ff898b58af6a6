"""Mixing sources to target shares by pivotal dependent rounding.

Each source gets a target in words; target over size is the number of times its
documents are taken, usually no whole number. The fractional part is rounded by
playing documents against each other: one gives words to the other until one of
them is taken whole or not at all, with odds that keep every document's expectation.
The survivor meets the next. Blocks of documents are reduced to one survivor each, the
survivors again, until one per source is left. Documents above their source's usual size
are settled first and the small ones make up for them, so a source ends within one
small document of its target.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import stored

FAN_IN = 64
MOST_REPEATS = 3
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame) -> DataFrame:
    """One row per source: ``source``, ``documents``, ``source_size``, ``target``.

    Weights 1, 2, 3 repeat over the sources in code-point order, null last. A target
    stops at three times the source's size and the excess is shared again by weight.
    Windows here run over one row per source.
    """
    totals = sizes.groupBy("source").agg(F.count(F.lit(1)).alias("documents"), F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    limit = F.col("source_size") * MOST_REPEATS
    ranked = totals.withColumn("weight", (place - 1) % 3 + 1).withColumn("order", F.struct(limit / F.col("weight"), "source"))
    # Sources reach their limits in the order of limit over weight: at each place,
    # the level is what those before it leave, per weight of the others.
    upward = Window.orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum(limit).over(upward), F.lit(0))
    weights = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(upward), F.lit(0))
    levels = ranked.withColumn("level", left / weights)
    fits = F.when(F.col("level") * F.col("weight") <= limit, F.col("order"))
    level = F.min_by("level", fits).over(whole)
    return levels.select("source", "documents", "source_size",
                         F.least(level * F.col("weight"), limit.cast("double")).alias("target"))


def _chance(*parts: Column) -> Column:
    """A number from 0 to 1 that depends on the given values alone."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 53)) / F.lit(float(1 << 53))


def _duel(state: Column, new: Column) -> Column:
    """Play the survivor against the next document; one of them is settled."""
    def settle(m: Column) -> Column:
        # Words the survivor can win from, or lose to, the other until one is whole.
        old, win, lose = m["old"], m["win"], m["lose"]
        wins = _chance(old["key"], new["key"]) * (win + lose) < lose
        old_room = F.when(wins, old["size"] * (1 - old["part"])).otherwise(old["size"] * old["part"])
        new_room = F.when(wins, new["size"] * new["part"]).otherwise(new["size"] * (1 - new["part"]))
        old_settled = old_room <= new_room
        moved = F.when(wins, win).otherwise(-lose)
        survivor = F.when(old_settled, _item(new, new["part"] - moved / new["size"])) \
            .otherwise(_item(old, old["part"] + moved / old["size"]))
        settled = F.when(old_settled, _item(old, wins.cast("double"))).otherwise(_item(new, (~wins).cast("double")))
        return F.struct(survivor.alias("survivor"), F.concat(m["settled"], F.array(settled)).alias("settled"))

    old = state["survivor"]
    match = F.struct(old.alias("old"), state["settled"].alias("settled"),
                     F.least(old["size"] * (1 - old["part"]), new["size"] * new["part"]).alias("win"),
                     F.least(old["size"] * old["part"], new["size"] * (1 - new["part"])).alias("lose"))
    return F.transform(F.array(match), settle)[0]


def _item(of: Column, part: Column) -> Column:
    return F.struct(of["key"].alias("key"), of["id"].alias("id"), of["size"].alias("size"),
                    F.greatest(F.lit(0.0), F.least(F.lit(1.0), part)).alias("part"))


def _reduced(items: DataFrame) -> DataFrame:
    """One row per block: its survivor and the settled rest."""
    def played(found: Column) -> Column:
        start = F.struct(found[0].alias("survivor"), F.slice(found, 1, 0).alias("settled"))
        return F.aggregate(F.slice(found, 2, F.greatest(F.size(found) - 1, F.lit(0))), start, _duel)

    found = F.sort_array(F.collect_list(F.struct("key", "id", "size", "part")))
    return (items.groupBy("source", "block").agg(found.alias("found"))
            .select("source", "block", F.transform(F.array("found"), played)[0].alias("played"))
            .select("source", "block", "played.survivor", "played.settled"))


def _tournament(items: DataFrame, most: int) -> tuple[list[DataFrame], DataFrame]:
    """Settled documents of every level, and the one survivor per source. ``most``: blocks of the largest source."""
    settled = []
    while True:
        level = stored(_reduced(items), "survivors")
        settled.append(level.select("source", F.explode("settled").alias("item")))
        if most <= 1:
            return settled, level
        most = -(-most // FAN_IN)
        items = level.select("source", F.floor(F.col("block") / FAN_IN).alias("block"), "survivor.*")


def mix_sources(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source") -> DataFrame:
    """Decide how often each document is taken so that sources reach their targets.

    Returns per row ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (words of
    its source), ``copies`` (0 to 3) and ``taken`` (words, repeats counted). The same
    input gives the same result. Null, empty and blank texts have size 0 and are taken
    as often as the target asks, rounded down. Rows that repeat an id, source and size are
    treated alike and count as one larger document. A null source is a source of its own.
    Other columns are ignored; an empty table gives an empty result.
    """
    rows = stored(documents.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"),
                                   F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
                  "sizes")
    targets = stored(source_targets(rows), "targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    shares = stored(targets.withColumn("whole", F.floor(rate + 1e-12)).withColumn("part", F.greatest(rate - F.col("whole"), F.lit(0.0)))
                    .withColumn("blocks", F.ceil(F.col("documents") / FAN_IN)), "shares")
    same_source = rows["source"].eqNullSafe(shares["source"])
    shared = rows.join(shares, same_source).drop(shares["source"])
    key = F.xxhash64("id", "size")
    items = stored(shared.where("size > 0 and part > 0").groupBy("source", "id", "size", "part", "blocks")
                   .agg(F.count(F.lit(1)).alias("times"), F.first(F.col("source_size") / F.col("documents")).alias("usual"))
                   .select("source", F.pmod(key, "blocks").alias("block"), key.alias("key"), F.struct("id", "size").alias("id"),
                           (F.col("size") * F.col("times")).cast("double").alias("size"), "part", "usual"), "items")
    most = shares.agg(F.max("blocks")).first()[0] or 0
    large, small = items.where("size > usual").drop("usual"), items.where("size <= usual").drop("usual")
    settled, last = _tournament(large, most)
    # The last large document is settled against all small ones together: what it takes
    # beyond its part, they give in proportion, and the reverse.
    up = (_chance(F.col("survivor.key"), F.lit(1)) < F.col("survivor.part")).cast("double")
    settled.append(last.select("source", _item(F.col("survivor"), up).alias("item")))
    owed = last.select(F.col("source").alias("source_"), (F.col("survivor.size") * (F.col("survivor.part") - up)).alias("owed"))
    pools = small.groupBy(F.col("source").alias("source_")).agg(F.sum("size").alias("pool"))
    shifts = stored(pools.join(owed, pools["source_"].eqNullSafe(owed["source_"]), "left")
                    .select(pools["source_"], (F.coalesce("owed", F.lit(0.0)) / F.col("pool")).alias("shift")), "shifts")
    part = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("part") + F.col("shift")))
    small = small.join(shifts, small["source"].eqNullSafe(shifts["source_"])).withColumn("part", part).drop("source_", "shift")
    more, last = _tournament(small, most)
    up = (_chance(F.col("survivor.key"), F.lit(1)) < F.col("survivor.part")).cast("double")
    settled += [*more, last.select("source", _item(F.col("survivor"), up).alias("item"))]
    decided = reduce(DataFrame.union, settled).select(
        F.col("source").alias("source_"), F.col("item.id.id").alias("id_"), F.col("item.id.size").alias("size_"),
        F.col("item.part").cast("int").alias("more"))
    joined = shared.join(decided, shared["id"].eqNullSafe(decided["id_"]) & shared["source"].eqNullSafe(decided["source_"])
                         & (shared["size"] == decided["size_"]), "left")
    copies = (F.col("whole") + F.coalesce("more", F.lit(0))).cast("int")
    return joined.select(F.col("id").alias("doc_id"), "source", "size", "source_size", "target", copies.alias("copies"),
                         (copies * F.col("size")).cast("long").alias("taken"))


def mixed(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          source_column: str = "source") -> DataFrame:
    """The documents of the mix, each as often as it is taken, with all their columns."""
    decisions = stored(mix_sources(documents, id_column, text_column, source_column).where("copies > 0")
                       .groupBy(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("size").alias("_size"))
                       .agg(F.first("copies").alias("_copies")), "copies")
    size = F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long")
    same = (F.col(id_column).eqNullSafe(F.col("_id")) & F.col(source_column).eqNullSafe(F.col("_source")) & (size == F.col("_size")))
    return (documents.join(decisions, same).withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
            .select(documents.columns))
