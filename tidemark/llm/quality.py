"""Text quality from compression: which dictionary packs a text better, that of good or of bad texts?

Two zstandard dictionaries are built from labelled texts. A text is compressed in
short blocks with each, so that a dictionary keeps its say however long the text is. The
difference of the two sizes per byte, calibrated by a logistic fit on labelled
texts, is the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 500
DICTIONARY = 110_000
PIECES = 20_000
LEVEL = 3
SHORT = 100.0       # bytes at which a text's own evidence weighs half
FIT_ROWS = 12_000   # labelled texts used for fitting
FIT_LONGEST = 100_000


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of bad and good texts, and the calibration's coefficients."""
    bad: bytes
    good: bytes
    coefficients: tuple[float, ...]


def _blocks(text: bytes) -> list[bytes]:
    return [text[i:i + BLOCK] for i in range(0, len(text), BLOCK)]


def _dictionary(texts: list[bytes]) -> bytes:
    pieces = [block for text in texts for block in _blocks(text)]
    pieces = pieces[::max(1, len(pieces) // PIECES)]
    try:
        return zstandard.train_dictionary(DICTIONARY, pieces).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: the texts themselves serve
        return b"".join(pieces)[-DICTIONARY:]


class Scorer:
    """Scores texts with a model; one per task."""

    def __init__(self, model: QualityModel):
        self.coefficients = np.array(model.coefficients)
        self._packers = [zstandard.ZstdCompressor(
            level=LEVEL, dict_data=zstandard.ZstdCompressionDict(data), write_content_size=False,
            write_checksum=False, write_dict_id=False) if data else None for data in (model.bad, model.good)]

    def features(self, texts: list[bytes]) -> np.ndarray:
        """Per text: weighted size difference per byte, weight of its length, one."""
        rows = np.ones((len(texts), 3))
        for row, text in zip(rows, texts):
            blocks = _blocks(text)
            bad, good = (sum(len(p.compress(b)) for b in blocks) if p else len(text) for p in self._packers)
            row[1] = len(text) / (len(text) + SHORT)
            row[0] = row[1] * (bad - good) / max(len(text), 1)
        return rows

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ self.coefficients, -30, 30)))


def fit_quality(sample: list[tuple[str, int]]) -> QualityModel:
    """Fit on pairs of text and label (1 good, 0 bad).

    Two thirds build the dictionaries, one third the calibration. With no labels at all every score is 0.5.
    """
    texts = [(text.encode(), int(label)) for text, label in sample]
    build, hold = [t for i, t in enumerate(texts) if i % 3], texts[::3]
    bad, good = (_dictionary([text for text, label in build if label == wanted]) for wanted in (0, 1))
    weights = np.zeros(3)
    if hold:
        x = Scorer(QualityModel(bad, good, (0.0, 0.0, 0.0))).features([text for text, _ in hold])
        y = np.array([label for _, label in hold], float)
        ridge = np.diag([1e-6, 1e-3, 1e-3])
        for _ in range(50):  # Newton steps of logistic regression
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ weights)
            weights = weights + step * min(1.0, 20 / (1e-9 + np.abs(step).max()))
    return QualityModel(bad, good, tuple(map(float, weights)))


def score_quality(documents: DataFrame, model: QualityModel, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier good) of every whole text.

    Null and empty texts get the score of a text without evidence. Rows are scored
    independently, so equal texts score alike and null ids pass. Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in batches:
            texts = [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(scorer.scores(texts), pa.float64())], ["doc_id", "score"])

    kind = documents.schema[id_column].dataType.simpleString()
    return documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")) \
        .mapInArrow(run, f"doc_id {kind}, score double")


def keep_good(documents: DataFrame, model: QualityModel, least: float, text_column: str = "text") -> DataFrame:
    """Rows whose text scores ``least`` or more, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    place = documents.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in batches:
            texts = [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in batch.column(place)]
            yield batch.filter(pa.array(scorer.scores(texts) >= least, pa.bool_()))

    return documents.mapInArrow(run, documents.schema)
