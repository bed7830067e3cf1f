"""Words as every operator of this package counts them: maximal runs of
characters other than space and the control characters 0x09 to 0x0D."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def split_words(texts: pa.Array) -> list[list[bytes]]:
    """The words of each text as UTF-8 (``bytes.split`` cuts at exactly the
    characters named above); none for null."""
    return [t.split() if t else [] for t in texts.cast(pa.binary()).to_pylist()]


def offsets_of(counts: np.ndarray) -> np.ndarray:
    """Start of each run of a concatenation, and its end."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with the columns ``used``; all others wait in a struct
    ``_others``, where their names clash with nothing."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(F.lit(0).alias("_"), *others).alias("_others"))


def restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """``rows`` of documents that were set aside, with the columns of ``docs``."""
    return rows.select(*(F.col(c if c in rows.columns else f"_others.`{c}`").alias(c) for c in docs.columns))
