"""Byte-level BPE: encoding by a transducer compiled lazily from the merge ranks, and streaming decoding.

The last token of a byte string's encoding is the only vocabulary entry that ends there
and may follow the last token of what is before it. So encoding needs no merging: a
transducer reads bytes, keeps every way the current token could have begun with the token
before it, and tells which token ends at each byte. Tokens that all ways have in common are
certain and leave after a bounded lookahead. Sets of ways become states when they are first
met and are remembered with their transitions.
"""

from __future__ import annotations

import base64
import codecs
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
INNER_BLANK = regex.compile(r" (?!\S)")
REMEMBERED = 400_000        # encoded chunks, and twice the transducer's states, that a task remembers before it starts anew
LONGEST_KEPT = 64           # characters of a remembered chunk
LOOKAHEAD = 4096            # bytes after which certain tokens are emitted
START = ((b"", None),)


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and ids from the text of a rank file: base64 token, blank, id."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


class MergeTransducer:
    """Token ids of one piece of text (a match of the split pattern)."""

    def __init__(self, ranks: dict[bytes, int], most_states: int = REMEMBERED // 2):
        self.ranks = ranks
        self.most_states = most_states
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._openings = {token[:i] for token in ranks for i in range(1, len(token))}
        self._follows: dict[int, bool] = {}  # key: token before * 2**32 + token
        self._edges: dict[tuple[int, int], list[tuple[bytes, int]]] = {}
        self._restart()

    def _restart(self) -> None:
        self._states = {START: 0}
        self._ways = [START]
        self._moves: dict[int, int] = {}  # state * 256 + byte: next state * 2**32 + ending token

    def _parts(self, token: bytes) -> tuple[bytes, bytes]:
        """The two tokens whose merge made this one: join the pair of lowest rank until two are left."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            _, i = min((self.ranks.get(parts[i] + parts[i + 1], len(self.ranks)), i) for i in range(len(parts) - 1))
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts[0], parts[1]

    def _edge(self, token: int, side: int) -> list[tuple[bytes, int]]:
        """What stands at the token's left (0) or right (1) end while it forms, and the rank that ends it."""
        known = self._edges.get((token, side))
        if known is None:
            text, until, known = self.tokens[token], len(self.ranks), []
            while True:
                known.append((text, until))
                if len(text) == 1:
                    break
                until, text = self.ranks[text], self._parts(text)[side]
            self._edges[token, side] = known
        return known

    def _may_follow(self, before: int | None, token: int) -> bool:
        """No merge across the border comes before the merges that form the two tokens."""
        if before is None:
            return True
        known = self._follows.get(before << 32 | token)
        if known is None:
            ranks, known = self.ranks, True
            for left, left_until in self._edge(before, 1):
                for right, right_until in self._edge(token, 0):
                    merge = ranks.get(left + right)
                    # Of equal merges the leftmost comes first.
                    if merge is not None and merge < left_until and merge <= right_until:
                        known = False
            self._follows[before << 32 | token] = known
        return known

    def _move(self, state: int, byte: int) -> int:
        """Find and remember the next state and the token that ends with this byte."""
        ways, ending = [], -1
        for opening, before in self._ways[state]:
            longer = opening + bytes((byte,))
            if longer in self._openings:
                ways.append((longer, before))
            token = self.ranks.get(longer)
            if ending < 0 and token is not None and self._may_follow(before, token):
                ending = token
        ways.append((b"", ending))
        following = tuple(ways)
        number = self._states.setdefault(following, len(self._ways))
        if number == len(self._ways):
            self._ways.append(following)
        self._moves[state << 8 | byte] = move = number << 32 | ending
        return move

    def _emit(self, ends: list[int], state: int) -> list[int]:
        """Take the certain tokens off the front of ``ends``: those that all ways have in common."""
        starts = {len(ends) - len(opening) for opening, _ in self._ways[state]}
        while len(starts) > 1:
            last = max(starts)
            starts.remove(last)
            starts.add(last - len(self.tokens[ends[last - 1]]))
        certain, tokens = starts.pop(), []
        at = certain
        while at:
            tokens.append(ends[at - 1])
            at -= len(self.tokens[ends[at - 1]])
        del ends[:certain]
        return tokens[::-1]

    def encode(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(self._ways) > self.most_states:
            self._restart()
            self._follows.clear()
        state, ids, ends, known = 0, [], [], self._moves.get
        for byte in piece:
            move = known(state << 8 | byte) or self._move(state, byte)
            state = move >> 32
            ends.append(move & 0xFFFFFFFF)
            if len(ends) == LOOKAHEAD:
                ids += self._emit(ends, state)
        at, rest = len(ends), []
        while at:
            rest.append(ends[at - 1])
            at -= len(self.tokens[ends[at - 1]])
        return ids + rest[::-1]


class PieceEncoder(dict):
    """Little-endian 32-bit ids of pieces of text, remembered for when they come again."""

    def __init__(self, machine, most: int):
        super().__init__()
        self.machine = machine
        self.most = most

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.machine.encode(piece.encode()), "<u4").tobytes()
        if len(piece) <= LONGEST_KEPT:
            if len(self) >= self.most:
                self.clear()
            self[piece] = ids
        return ids


class ChunkEncoder(dict):
    """Encodes texts as little-endian 32-bit ids, remembering what stands between blanks.

    A blank before a character other than white space always begins a new piece, so
    the text between two such blanks can be encoded on its own and looked up when it comes again.
    Keys are chunks without their leading blank.
    """

    def __init__(self, encode_chunk, most: int):
        super().__init__()
        self.encode_chunk = encode_chunk
        self.most = most

    def __missing__(self, chunk: str) -> bytes:
        ids = self.encode_chunk(" " + chunk)
        if len(chunk) <= LONGEST_KEPT:
            if len(self) >= self.most:
                self.clear()
            self[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if INNER_BLANK.search(text):
            return self.encode_chunk(text)  # a run of white space belongs together
        first, *rest = text.split(" ")
        return self.encode_chunk(first) + b"".join(map(self.__getitem__, rest))


def cached_encoder(machine, most: int = REMEMBERED) -> ChunkEncoder:
    """Encoder of whole texts; ``machine`` encodes each match of the split pattern that is not remembered."""
    split, pieces = regex.compile(PATTERN), PieceEncoder(machine, most)

    def encode_chunk(chunk: str) -> bytes:
        return b"".join(map(pieces.__getitem__, split.findall(chunk)))

    return ChunkEncoder(encode_chunk, most)


def text_encoder(ranks: dict[bytes, int], remembered: int = REMEMBERED) -> ChunkEncoder:
    """Encoder of whole texts by the transducer of the given ranks."""
    return cached_encoder(MergeTransducer(ranks, remembered // 2), remembered)


def decode_stream(blocks: Iterable[Iterable[int]], tokens: dict[int, bytes]) -> Iterator[str]:
    """Text of id blocks as they come; a character cut between blocks appears with the later one.

    Bytes that are no UTF-8 become U+FFFD.
    """
    characters = codecs.getincrementaldecoder("utf-8")(errors="replace")
    for block in blocks:
        yield characters.decode(b"".join(map(tokens.__getitem__, block)))
    yield characters.decode(b"", final=True)


def encode_documents(documents: DataFrame, rank_file: str, id_column: str = "doc_id", text_column: str = "text",
                     remembered: int = REMEMBERED) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (little-endian 32-bit token ids) of every text.

    ``rank_file`` is read by the driver and sent to the tasks; its size does not depend on
    the data. Null and empty texts have no ids. Rows are independent of each other, so
    repeated rows and null ids pass through. Other columns are ignored.

    A task needs up to 250 MB with the default of ``remembered``; a quarter of it takes 100 MB and twice the time.
    """
    with open(rank_file, "rb") as file:
        ranks = documents.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(read_ranks(ranks.value), remembered)  # its memory is free again after the task
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = [encoder.encode(text) if text else b"" for text in part.column(1).to_pylist()]
                yield pa.record_batch([part.column(0), pa.array([len(i) // 4 for i in ids], pa.int64()),
                                       pa.array(ids, pa.binary())], ["doc_id", "n_tokens", "ids"])

    kind = documents.schema[id_column].dataType.simpleString()
    return documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")) \
        .mapInArrow(run, f"doc_id {kind}, n_tokens long, ids binary")


def decode_documents(encoded: DataFrame, rank_file: str, block: int = 4096) -> DataFrame:
    """Add ``text`` to the columns of :func:`encode_documents`, decoded in blocks of ids."""
    with open(rank_file, "rb") as file:
        ranks = encoded.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in read_ranks(ranks.value).items()}
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = []
                for value in part.column(2):
                    ids = np.frombuffer(value.as_buffer(), "<u4").tolist()
                    blocks = (ids[i:i + block] for i in range(0, len(ids), block))
                    texts.append("".join(decode_stream(blocks, tokens)))
                yield pa.record_batch([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(run, f"doc_id {kind}, n_tokens long, ids binary, text string")
