"""Fill-in-the-middle examples: texts cut into three parts whose order is changed, and back.

Spark decides each text's form and cuts. The bytes then move by displacement: a difference
array over a block of texts holds, at every cut, by how much the shift changes; its
cumulative sum is the way of each byte, and one numpy scatter writes all outputs of the
block. Restoring finds the marks in the outputs and gathers the bytes by the inverse shifts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.blocks import text_blocks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARK = len(PREFIX)
PLAIN, PSM, SPM = "plain", "psm", "spm"
WINDOW = 1 << 18  # bytes whose shifts are in memory at once


def _draws(ids: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on seed and id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(ids.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def _code_points(data: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Byte positions of the code points with the given ascending numbers."""
    places, seen = np.full(len(numbers), len(data), np.int64), 0
    for start in range(0, len(data), WINDOW):
        heads = np.flatnonzero((data[start:start + WINDOW] & 0xC0) != 0x80)
        low, high = np.searchsorted(numbers, (seen, seen + len(heads)))
        places[low:high] = heads[numbers[low:high] - seen] + start
        seen += len(heads)
    return places


def _ways(begins: np.ndarray, shifts: np.ndarray, size: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Target of every position below ``size``, window by window; segments start at ``begins`` with ``shifts``."""
    steps = np.diff(shifts, prepend=0)
    for start in range(0, size, WINDOW):
        stop = min(start + WINDOW, size)
        change = np.ones(stop - start, np.int64)  # positions themselves grow by one
        first, last = np.searchsorted(begins, (start, stop - 1), "right")
        change[0] = start + shifts[first - 1]
        np.add.at(change, begins[first:last] - start, steps[first:last])
        yield start, stop, np.cumsum(change)


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in one array and where each starts, with the end last."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[edges[0]:edges[-1]], edges - edges[0]


def _texts_of(data: np.ndarray, edges: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(data))


def scatter_parts(texts: pa.Array, forms: np.ndarray, cuts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Outputs of a block of texts. ``cuts``: ends of prefix and middle in code points, a row per text."""
    data, edges = _bytes_of(texts)
    starts, ends = edges[:-1], edges[1:]
    firsts = np.cumsum(lengths) - lengths
    first, second = _code_points(data, (cuts + firsts[:, None]).ravel()).reshape(-1, 2).T
    moved, spm = forms != PLAIN, forms == SPM
    out_edges = np.concatenate(([0], np.cumsum(ends - starts + 3 * MARK * moved)))
    out = out_edges[:-1]
    prefix = np.where(spm, out + 2 * MARK + ends - second, out + MARK)
    suffix = np.where(spm, out + MARK, out + 2 * MARK + first - starts)
    middle = out_edges[1:] - (second - first)
    shifts = np.where(moved, (prefix - starts, middle - first, suffix - second), out - starts)
    output = np.empty(out_edges[-1], np.uint8)
    for start, stop, ways in _ways(np.column_stack((starts, first, second)).ravel(), shifts.T.ravel(), len(data)):
        output[ways] = data[start:stop]
    for mark, place in ((PREFIX, prefix), (SUFFIX, suffix), (MIDDLE, middle)):
        for i, byte in enumerate(mark.encode()):
            output[place[moved] - MARK + i] = byte
    return _texts_of(output, out_edges)


def gather_parts(outputs: pa.Array, forms: np.ndarray) -> pa.Array:
    """The texts that a block of outputs was made of, from the outputs and their forms alone."""
    data, edges = _bytes_of(outputs)
    starts, ends = edges[:-1], edges[1:]
    moved, spm = forms != PLAIN, forms == SPM
    after = []  # where the part behind each mark starts, per changed text
    for mark in (PREFIX, SUFFIX, MIDDLE):
        a, b, c = mark.encode()
        found = np.flatnonzero((data[:-2] == a) & (data[1:-1] == b) & (data[2:] == c)) if len(data) > 2 else np.empty(0, int)
        places = starts.copy()
        places[moved] = found[moved[np.searchsorted(edges, found, "right") - 1]] + MARK
        after.append(places)
    prefix, suffix, middle = after
    prefix_size = np.where(spm, middle, suffix) - MARK - prefix
    middle_size = ends - middle
    text_edges = np.concatenate(([0], np.cumsum(ends - starts - 3 * MARK * moved)))
    text = text_edges[:-1]
    first = np.where(moved, text + prefix_size, text)
    second = np.where(moved, first + middle_size, text)
    shifts = np.where(moved, (prefix - text, middle - first, suffix - second), starts - text)
    restored = np.empty(text_edges[-1], np.uint8)
    for start, stop, ways in _ways(np.column_stack((text, first, second)).ravel(), shifts.T.ravel(), len(restored)):
        restored[start:stop] = data[ways]
    return _texts_of(restored, text_edges)


def fill_in_middle(documents: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of every whole text.

    Forms: ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) and ``plain``, the text
    itself with null part sizes, for a share of the texts, empty ones and those that hold a mark.
    Cuts fall between code points (``n`` of them) and depend on seed and id alone, so reruns
    agree and rows with the same id are cut by the same draws. A null text counts as
    empty, a null id as an empty one. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    h1, h2, h3, h4 = _draws(F.col(id_column), seed)
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = (F.when((F.length(text) == 0) | marked | (h3 % 100 >= 100 - plain_percent), PLAIN)
            .when(h4 % 100 < spm_percent, SPM).otherwise(PSM))
    units = F.length(text).cast("long") + 1
    planned = documents.select(F.col(id_column).alias("doc_id"), text.alias("text"), (units - 1).alias("n"), form.alias("form"),
                               F.least(h1 % units, h2 % units).alias("first"), F.greatest(h1 % units, h2 % units).alias("second"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_blocks(batch, 1):
                forms = part.column(3).to_numpy(zero_copy_only=False).astype(str)
                n, first, second = (part.column(i).to_numpy() for i in (2, 4, 5))
                plain = forms == PLAIN
                yield pa.record_batch(
                    [part.column(0), part.column(2), part.column(3), pa.array(first, mask=plain), pa.array(second - first, mask=plain),
                     scatter_parts(part.column(1), forms, np.column_stack((first, second)), n)],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    kind = documents.schema[id_column].dataType.simpleString()
    return planned.mapInArrow(run, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restore_order(examples: DataFrame) -> DataFrame:
    """Add ``restored``, the original text, to rows with ``output`` and ``form``; all columns stay."""
    place, form = examples.columns.index("output"), examples.columns.index("form")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_blocks(batch, place):
                forms = part.column(form).to_numpy(zero_copy_only=False).astype(str)
                yield pa.record_batch([*part.columns, gather_parts(part.column(place), forms)], [*part.schema.names, "restored"])

    return examples.mapInArrow(run, examples.select("*", F.lit("").alias("restored")).schema)
