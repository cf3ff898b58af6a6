"""Language of every word by a linear-chain conditional random field.

A word's evidence comes from its affixes, letter trigrams and itself; learned
transitions say how seldom the language changes between neighbours. The
forward-backward algorithm gives each word's language probabilities over the whole text,
which also find the switches in mixed text. A document's language is the one with
the highest mean probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shingles import Shingler

BUCKETS = 1 << 16
SEGMENT = 20        # words of one text in a training chain
SEGMENTS = 3        # texts in a training chain
FIT_ROWS = 4_000    # labelled texts used for fitting
FIT_LONGEST = 100_000
ROUNDS = 40
MOST_WORDS = 300_000    # words whose evidence a task remembers
BENEFIT = 5         # trigrams that every text is taken to share with known ones
BLOCK_BYTES = 1 << 20   # text labelled at a time
LETTER = regex.compile(r"\p{L}")
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Labels, word-feature weights (bucket x label), transition scores (from x to) and the trigrams of the texts learned from."""
    labels: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray
    trigrams: np.ndarray


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature buckets of lower-cased words, and for each the number of its word.

    Features are the word itself, its byte trigrams with a blank at either end, and its
    first and last three and four bytes. Words without a letter have none.
    """
    if not words:
        return np.empty(0, int), np.empty(0, int)
    text = f" {' '.join(words)} ".encode()
    data = np.frombuffer(text, np.uint8)
    blanks = np.flatnonzero(data == 32)
    starts, ends = blanks[:-1], blanks[1:]
    sizes = ends - starts - 1
    wide = data.astype(np.uint64)
    letters = np.concatenate(([0], np.cumsum((data >= 128) | ((data >= 97) & (data <= 122)))))
    spoken = letters[ends] > letters[starts]

    def grams(first: np.ndarray, length: int, kind: int) -> np.ndarray:
        mixed = np.full(len(first), kind, np.uint64)
        for i in range(length):
            mixed = (mixed + wide[first + i]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        return mixed

    owner = np.repeat(np.arange(len(words)), sizes)
    inner = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[owner]
    owners, found = [owner, np.arange(len(words))], [grams(inner, 3, 0), Shingler(1).word_hashes(text)]
    for length in (3, 4):
        own = np.flatnonzero(sizes >= length)
        owners += [own, own]
        found += [grams(starts[own] + 1, length, length), grams(ends[own] - length, length, 8 + length)]
    owner = np.concatenate(owners)
    keep = spoken[owner]
    return (np.concatenate(found)[keep] >> np.uint64(48)).astype(int), owner[keep]


def _scaled(scores: np.ndarray) -> np.ndarray:
    """Exponentials of scores, the largest of each row being one."""
    return np.exp(scores - scores.max(axis=-1, keepdims=True))


def _normal(x: np.ndarray) -> np.ndarray:
    return x / x.sum(axis=1, keepdims=True)


def marginals(evidence: np.ndarray, lengths: np.ndarray, transitions: np.ndarray,
              count_pairs: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of each word in texts laid end to end, and expected transitions if asked for.

    ``evidence`` holds exponentials per word and label. All texts advance together, one word a step,
    the longest first so that those still running are a leading block.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    running = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    step = np.exp(transitions)
    forward = np.empty_like(evidence)
    back = np.ones_like(evidence)
    now = np.ones((len(lengths), evidence.shape[1]))
    for t, n in enumerate(running):
        at = starts[:n] + t
        now = _normal((now[:n] @ step if t else now[:n]) * evidence[at])
        forward[at] = now
    pairs = np.zeros_like(step)
    now = np.ones((0, evidence.shape[1]))
    for t in range(len(running) - 1, 0, -1):
        n = running[t]
        at = starts[:n] + t
        seen = evidence[at]
        seen[:len(now)] *= now
        now = _normal(seen @ step.T)
        back[at - 1] = now
        if count_pairs:
            before = forward[at - 1]
            pairs += step * (before.T @ (seen / ((before @ step) * seen).sum(axis=1, keepdims=True)))
    return _normal(forward * back), pairs


def fit_languages(sample: list[tuple[str, str]]) -> LanguageModel:
    """Fit on pairs of text and language, by gradient steps on the likelihood of whole chains.

    A chain joins stretches of several texts, so that the field meets changes of language.
    """
    labels = tuple(sorted({label for _, label in sample}))
    if not labels:
        return LanguageModel((), np.zeros((BUCKETS, 0)), np.zeros((0, 0)), letter_trigrams(""))
    rng = np.random.default_rng(5)
    stretches = []
    for text, label in sample:
        words = text.lower().split()
        for start in rng.permutation(np.arange(0, len(words), SEGMENT))[:4]:
            stretches.append((words[start:start + SEGMENT], labels.index(label)))
    stretches = [stretches[i] for i in rng.permutation(len(stretches))]
    number: dict[str, int] = {}
    words = np.array([number.setdefault(word, len(number)) for stretch, _ in stretches for word in stretch], int)
    gold = np.array([label for stretch, label in stretches for _ in stretch], int)
    lengths = np.array([sum(len(s) for s, _ in stretches[i:i + SEGMENTS]) for i in range(0, len(stretches), SEGMENTS)], int)
    flat, owner = word_features(list(number))
    size = len(labels)
    inside = np.ones(len(words), bool)
    inside[np.cumsum(lengths)[:-1]] = False
    changes = np.zeros((size, size))
    np.add.at(changes, (gold[:-1][inside[1:]], gold[1:][inside[1:]]), 1)
    weights, transitions = np.zeros((BUCKETS, size)), np.zeros((size, size))
    spread = np.full((BUCKETS, size), 1e-8)
    for _ in range(ROUNDS):
        scores = np.stack([np.bincount(owner, weights[flat, k], len(number)) for k in range(size)], axis=1)
        found, pairs = marginals(_scaled(scores)[words], lengths, transitions, count_pairs=True)
        found[np.arange(len(words)), gold] -= 1
        blame = np.stack([np.bincount(words, found[:, k], len(number)) for k in range(size)], axis=1)
        slope = np.stack([np.bincount(flat, blame[owner, k], BUCKETS) for k in range(size)], axis=1) + 0.1 * weights
        spread += slope ** 2
        weights -= 0.3 * slope / np.sqrt(spread)
        transitions += 0.5 * np.log((changes + 1) / (pairs + 1))
    return LanguageModel(labels, weights, transitions, np.unique(letter_trigrams(" ".join(number))))


def letter_trigrams(text: str) -> np.ndarray:
    """Numbers of the byte trigrams around each letter of a text, words ending with blanks."""
    data = np.frombuffer(f" {' '.join(text.lower().split())} ".encode(), np.uint8)
    around = (data[:-2].astype(np.int32) << 16) | (data[1:-1].astype(np.int32) << 8) | data[2:]
    return around[(data[1:-1] >= 128) | ((data[1:-1] >= 97) & (data[1:-1] <= 122))]


def known_share(texts: list[str | None], known: np.ndarray) -> np.ndarray:
    """Share of each text's letter trigrams that ``known``, a table over all trigrams, marks.

    A few letters prove little, so every text starts with ``BENEFIT`` known ones.
    """
    found = (known[letter_trigrams(text or "")] for text in texts)
    return np.array([(marks.sum() + BENEFIT) / (len(marks) + BENEFIT) for marks in found])


class WordEvidence:
    """Evidence of words met so far: exponentials per label, and whether the word has a letter."""

    def __init__(self, model: LanguageModel):
        self.weights = model.weights
        self._forget(0)

    def _forget(self, needed: int) -> None:
        self.numbers: dict[str, int] = {}
        self.rows = np.empty((max(MOST_WORDS, needed), self.weights.shape[1] + 1))

    def of(self, words: list[str]) -> np.ndarray:
        distinct = dict.fromkeys(words)
        new = [word for word in distinct if word not in self.numbers]
        if len(self.numbers) + len(new) > len(self.rows):
            self._forget(len(distinct))
            new = list(distinct)
        start, end = len(self.numbers), len(self.numbers) + len(new)
        self.numbers.update(zip(new, range(start, end)))
        flat, owner = word_features(new)
        for k in range(self.weights.shape[1]):
            self.rows[start:end, k] = np.bincount(owner, self.weights[flat, k], len(new))
        self.rows[start:end, :-1] = _scaled(self.rows[start:end, :-1])
        self.rows[start:end, -1] = np.bincount(owner, minlength=len(new)) > 0
        return self.rows[np.fromiter(map(self.numbers.__getitem__, words), int, len(words))]


def _blocks(rows: pa.RecordBatch, place: int) -> Iterator[pa.RecordBatch]:
    """Slices with at most ``BLOCK_BYTES`` of text in column ``place``; a longer text has a slice of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(rows.column(place)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < rows.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + BLOCK_BYTES, side="right")))
        yield rows.slice(start, stop - start)
        start = stop


def _word_languages(texts: list[str | None], model: LanguageModel, known: WordEvidence) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Language probabilities of all words, whether each has a letter, and the number of words per text."""
    split = [text.lower().split() if text and LETTER.search(text) else [] for text in texts]
    lengths = np.array([len(words) for words in split], int)
    evidence = known.of([word for words in split for word in words])
    found, _ = marginals(np.ascontiguousarray(evidence[:, :-1]), lengths, model.transitions)
    return found, evidence[:, -1], lengths


def clearness(texts: list[str | None], model: LanguageModel, known: WordEvidence) -> np.ndarray:
    """Mean probability of each word's own likeliest language: high in mixed texts too, 0 without known words."""
    if not model.labels:
        return np.zeros(len(texts))
    found, spoken, lengths = _word_languages(texts, model, known)
    owner = np.repeat(np.arange(len(texts)), lengths)
    return (np.bincount(owner, found.max(axis=1) * spoken, len(texts))
            / np.maximum(1, np.bincount(owner, spoken, len(texts))))


def label_texts(texts: list[str | None], model: LanguageModel, known: WordEvidence) -> list[tuple[str, float, np.ndarray]]:
    """Per text: language, its mean probability, and the label number of every word."""
    if not model.labels:
        return [(UNKNOWN, 0.0, np.empty(0, int)) for _ in texts]
    found, spoken, lengths = _word_languages(texts, model, known)
    ends = np.cumsum(lengths)
    sums = np.concatenate((np.zeros((1, found.shape[1] + 1)),
                           np.cumsum(np.column_stack((found * spoken[:, None], spoken)), axis=0)))
    totals = sums[ends] - sums[ends - lengths]
    out = []
    for total, end, length in zip(totals, ends, lengths):
        if total[-1] < 0.5:
            out.append((UNKNOWN, 0.0, np.empty(0, int)))
        else:
            best = int(total[:-1].argmax())
            out.append((model.labels[best], float(min(1.0, total[best] / total[-1])), found[end - length:end].argmax(axis=1)))
    return out


def identify_languages(documents: DataFrame, model: LanguageModel, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``mixed`` of every whole text.

    ``lang_pred`` is a learned label, or ``und`` with score 0 if the text is null or has no
    letter; ``mixed`` counts the places where the language changes between words. Rows are
    independent of each other; null ids pass. Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        known = WordEvidence(model)
        for rows in batches:
            for part in _blocks(rows, 1):
                found = label_texts(part.column(1).to_pylist(), model, known)
                yield pa.record_batch([part.column(0), pa.array([f[0] for f in found], pa.string()),
                                       pa.array([f[1] for f in found], pa.float64()),
                                       pa.array([int(np.count_nonzero(np.diff(f[2]))) for f in found], pa.int64())],
                                      ["doc_id", "lang_pred", "score", "mixed"])

    kind = documents.schema[id_column].dataType.simpleString()
    return documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")) \
        .mapInArrow(run, f"doc_id {kind}, lang_pred string, score double, mixed long")


def keep_identified(documents: DataFrame, model: LanguageModel, least: float, familiar: float = 0.55,
                    text_column: str = "text") -> DataFrame:
    """Rows whose words are in known languages, one or several, with a mean probability of ``least`` or more; all columns stay.

    The field spreads all probability over the languages it knows, so text in another
    language or in none gives itself away by its letters: at least a share of ``familiar`` of its
    trigrams must occur in the texts learned from.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    place = documents.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordEvidence(shared.value)
        trigrams = np.zeros(1 << 24, bool)
        trigrams[shared.value.trigrams] = True
        for rows in batches:
            for part in _blocks(rows, place):
                texts = part.column(place).to_pylist()
                found = clearness(texts, shared.value, known)
                yield part.filter(pa.array((found > 0) & (found >= least) & (known_share(texts, trigrams) >= familiar)))

    return documents.mapInArrow(run, documents.schema)
