"""Bounded, repeatable samples of labelled texts for fitting models on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 1 << 20


def labelled_sample(documents: DataFrame, labels: DataFrame, rows: int, longest: int,
                    id_column: str = "doc_id") -> list[tuple[str, object]]:
    """About ``rows`` pairs of text and label at most, picked by id hash.

    ``documents`` has the id and ``text``, ``labels`` the id and ``label``. Rows without a text or
    label and texts above ``longest`` bytes are left out, so the driver receives at
    most about ``rows * longest`` bytes whatever the size of the tables.
    """
    known = labels.where("label is not null").select(id_column, "label")
    share = min(1.0, rows / max(1, known.count()))
    picked = F.pmod(F.xxhash64(F.lit(17), F.col(id_column)), F.lit(STEPS)) < F.lit(int(share * STEPS))
    texts = documents.where(picked & F.col("text").isNotNull() & (F.octet_length("text") <= longest)).select(id_column, "text")
    found = texts.join(known.where(picked).dropDuplicates([id_column]), id_column).select(id_column, "text", "label").collect()
    return [(row["text"], row["label"]) for row in sorted(found, key=lambda r: (r[id_column], r["text"]))]
