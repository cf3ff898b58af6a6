"""Secrets in texts: known forms by pattern, unknown ones by how badly they tokenize.

A tokenizer's vocabulary holds what people write often, so words take few tokens and random
strings many: 16 random letters and digits need about 11 tokens, 16 letters of prose
about 5. Long strings with few characters per token are reported, after leaving out what is
random by nature but no secret: digests, UUIDs, numbers, and host and file names.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.blocks import text_blocks
from tidemark.llm.byte_pairs import PATTERN, read_ranks

# Kinds of spans, in the order in which those with the same start are listed.
ASSIGN, ACCESS, HEX, RANDOM = "assign", "access", "hex", "random"
KINDS = [ASSIGN, ACCESS, HEX, RANDOM]

ASSIGNMENT = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX_RUN = re.compile(r"[0-9a-f]{16,}")
SHORTEST_VALUE = 12

LONG_STRING = re.compile(r"(?<![\w+/.@-])[A-Za-z0-9+/_-]{16,}+={0,2}(?!\w|[.@]\w)")
# Digests by their usual lengths (MD5, SHA-1, SHA-2), UUIDs, and numbers with or without separators.
IDENTIFIER = re.compile(r"(?i)(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
                        r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9+/_-]+=*)")
FEW_CHARACTERS = 1.7  # per token: 97 % of random strings of letters and digits have fewer, words have more
WORD = re.compile(r"[A-Za-z]?[a-z]+")
WORD_DISCOUNT = 0.85  # strings that could be rare compound words must have fewer characters per token
PIECE = 1000          # characters that are tokenized at once


def characters_per_token(value: str, encoder: tiktoken.Encoding) -> float:
    """Mean length of the value's tokens; very long values are tokenized piece by piece."""
    return len(value) / sum(len(encoder.encode_ordinary(value[i:i + PIECE])) for i in range(0, len(value), PIECE))


def secret_spans(text: str, density: Callable[[str], float], fewest: float = FEW_CHARACTERS) -> list[tuple[int, int, str]]:
    """Start, end and kind of every span, in code points, ordered by start and kind."""
    spans = [(*m.span(), ASSIGN) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= SHORTEST_VALUE]
    spans += [(*m.span(), ACCESS) for m in ACCESS_KEY.finditer(text)]
    spans += [(*m.span(), HEX) for m in HEX_RUN.finditer(text)]
    for m in LONG_STRING.finditer(text):
        if not IDENTIFIER.fullmatch(m[0]) and density(m[0]) < fewest * (WORD_DISCOUNT if WORD.fullmatch(m[0]) else 1):
            spans.append((*m.span(), RANDOM))
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[2])))


def find_secrets(documents: DataFrame, rank_file: str, fewest: float = FEW_CHARACTERS, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` (start, end, kind) of every whole text.

    Positions count code points; the end is exclusive. Kinds may overlap: an assigned hex
    string is both. Null and empty texts have no spans. Rows are independent of
    each other, so repeated rows and null ids pass through. Other columns are ignored.
    ``rank_file`` is read by the driver and sent to the tasks.
    """
    with open(rank_file, "rb") as file:
        ranks = documents.sparkSession.sparkContext.broadcast(file.read())
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=read_ranks(ranks.value), special_tokens={})
        for batch in batches:
            for part in text_blocks(batch, 1):
                found = [[{"start": a, "end": b, "kind": kind} for a, b, kind in
                          secret_spans(text or "", lambda value: characters_per_token(value, encoder), fewest)]
                         for text in part.column(1).to_pylist()]
                yield pa.record_batch([part.column(0), pa.array(found, spans)], ["doc_id", "spans"])

    kind = documents.schema[id_column].dataType.simpleString()
    return documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")) \
        .mapInArrow(run, f"doc_id {kind}, spans array<struct<start: long, end: long, kind: string>>")


def of_kinds(spans: Column, kinds: list[str]) -> Column:
    """The spans of the given kinds."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")
