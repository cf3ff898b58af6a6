"""Bottom-k sketches of word-shingle hashes as document fingerprints.

A sketch is the ascending array of a text's k smallest distinct shingle hashes. Sketches
of parts merge into the sketch of the whole, and two sketches estimate how alike
their texts are. Everything is a column expression, so sketches work in any query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import stored

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
ROWS_PER_RANGE = 2000
SEGMENTS = 64
BLANK = " \t\n\x0b\f\r"


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def sketch(text: Column, size: int = SKETCH_SIZE, words: int = SHINGLE_WORDS) -> Column:
    """The text's sketch. Shorter texts have one shingle, all their words; null and blank texts none."""
    def shingles(hashes: Column) -> Column:
        many = F.transform(F.sequence(F.lit(0), F.size(hashes) - words),
                           lambda i: F.xxhash64(*[hashes[i + k] for k in range(words)]))
        return F.when(F.size(hashes) >= words, many).otherwise(F.array(F.xxhash64(hashes)))

    trimmed = F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(BLANK))
    hashes = F.transform(F.split(trimmed, r"[\x20\x09-\x0D]+"), lambda w: F.xxhash64(w))
    found = F.slice(F.sort_array(F.array_distinct(_bound(hashes, shingles))), 1, size)
    return F.when(F.length(trimmed) > 0, found).otherwise(F.array().cast("array<bigint>"))


def merged(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Sketch of two collections together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated Jaccard similarity; 1 for two sketches without shingles."""
    def shared(both: Column) -> Column:
        return F.size(F.array_intersect(F.array_intersect(both, a), b)) / F.size(both)

    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(_bound(merged(a, b, size), shared))


def distinct_shingles(a: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below the sketch size."""
    reached = (F.element_at(a, -1).cast("double") + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / reached)


def containment(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of ``a``'s shingles that ``b`` has; 1 if ``a`` has none."""
    alike = resemblance(a, b, size)
    common = alike / (1 + alike) * (distinct_shingles(a, size) + distinct_shingles(b, size))
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, size)))


def encoded(a: Column) -> Column:
    """The sketch as text: base64 of its hashes, eight bytes each, most significant first."""
    return F.base64(F.unhex(F.concat_ws("", F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")))))


def _range_of(ids: Column, bounds: list[int], widths: list[int], starts: list[int]) -> Column:
    """Number of the id range that holds an id, by a binary search written as an expression."""
    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(starts[low]) + F.floor((ids - F.lit(bounds[low])) / F.lit(widths[low]))
        middle = (low + high + 1) // 2
        return F.when(ids < F.lit(bounds[middle]), search(low, middle - 1)).otherwise(search(middle, high))

    return search(0, len(bounds) - 1).cast("long")


def with_next_text(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``text`` and ``range`` of each row, ready for windows over ``range`` that also see the next row.

    Rows are dealt over ranges of consecutive ids that hold about 2,000 rows each. The
    first row of every range is repeated at the end of the range before it (after the
    last: the first), marked ``guest``.
    """
    rows = documents.select(F.coalesce(F.col(id_column).cast("long"), F.lit(-(1 << 62))).alias("order"),
                            F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    count, low, high, cuts = rows.agg(
        F.count(F.lit(1)), F.min("order"), F.max("order"),
        F.percentile_approx("order", [i / SEGMENTS for i in range(1, SEGMENTS)], 10_000)).first()
    bounds = sorted({low or 0, *(cuts or [])})
    per_segment = max(1, (count or 0) // (ROWS_PER_RANGE * len(bounds)))
    spans = [b - a for a, b in zip(bounds, [*bounds[1:], (high or 0) + 1])]
    widths = [max(1, -(-span // per_segment)) for span in spans]
    starts = [0]
    for span, width in zip(spans, widths):
        starts.append(starts[-1] + -(-span // width))
    placed = rows.withColumn("range", _range_of(F.col("order"), bounds, widths, starts))
    # One row per range; its first id also closes the range before it.
    firsts = placed.groupBy("range").agg(F.min("order").alias("order"))
    by_range = Window.orderBy("range")
    closing = stored(firsts.select("order", F.coalesce(F.lag("range").over(by_range), F.max("range").over(Window.partitionBy()))
                                   .alias("before")), "ranges")
    seats = F.when(F.col("before").isNull(), F.array(F.struct("range", F.lit(False).alias("guest")))) \
        .otherwise(F.array(F.struct("range", F.lit(False).alias("guest")),
                           F.struct(F.col("before").alias("range"), F.lit(True).alias("guest"))))
    return (placed.join(closing, "order", "left").select("doc_id", "order", "text", F.explode(seats).alias("seat"))
            .select("doc_id", "order", "text", "seat.*"))


def fingerprint_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint every document and test the fingerprints against an edited copy and the next document.

    The edited text replaces the last half of the code points by the first as many of the
    next document in id order (after the last: the first). Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next`` (estimated similarity to the edited text and to the next document) and
    ``n_shingles`` (estimated). A null text counts as an empty one, whose fingerprint is
    the empty string; two empty texts are alike to 1. Null ids come first in the order;
    rows with the same id are ordered by text hash. Other columns are ignored.
    """
    seated = with_next_text(documents, id_column, text_column).repartition("range")
    order = Window.partitionBy("range").orderBy("guest", "order", "hash")
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.col("text").substr(F.lit(1), F.length("text") - half), F.col("next").substr(F.lit(1), half))
    rows = (seated.withColumn("hash", F.xxhash64("text")).withColumn("own", sketch(F.col("text")))
            .select("*", F.lead("text").over(order).alias("next"), F.lead("own").over(order).alias("next_own"))
            .where("not guest").select("doc_id", "text", "own", "next_own", edited.alias("edited")))
    rows = rows.select("doc_id", F.length("text").cast("long").alias("n_chars"), "own", "next_own",
                       F.sha2("edited", 256).alias("edited_sha256"), sketch(F.col("edited")).alias("changed"))
    return rows.select("doc_id", "n_chars", "edited_sha256", encoded(F.col("own")).alias("fingerprint"),
                       encoded(F.col("changed")).alias("edited_fingerprint"),
                       resemblance(F.col("own"), F.col("changed")).alias("near_edited"),
                       resemblance(F.col("own"), F.col("next_own")).alias("near_next"),
                       distinct_shingles(F.col("own")).alias("n_shingles"))
