"""Looking up the words of texts in a lexicon of any size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailgraph.llm import batches
from mailgraph.llm.tables import stored


def word_places(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of `data` begin and end. All other bytes are spaces;
    a word ends with its row."""
    inside = data != 32
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] |= inside[cuts]
    ends[cuts - 1] |= inside[cuts - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def position(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of `wanted` in the sorted `keys`, and which are there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _search(held, find, earlier: str | None):
    def search(rows: pa.RecordBatch) -> list[bytes]:
        found = find(rows, *held.value)
        if earlier is None:
            return found
        return [a + b for a, b in zip(rows.column("row").field(earlier).to_pylist(), found)]
    return search


def looked_up(docs: DataFrame, text_column: str, entries: DataFrame, parts: int, find: Callable,
              made: str, finish: Callable) -> DataFrame:
    """`docs` with the columns `made`. `entries` (key, value, part) are the
    lexicon in `parts` parts, each small enough for a task.

    `find` gets rows with a column `text`, and a part's sorted keys and their
    values; it returns what it found, as bytes for each row. `finish` gets the
    rows and what was found in all parts, and returns the new columns. Each
    part takes a pass over the texts; one part is the rule.
    """
    earlier: list[str] = []
    for i in range(parts):
        part = entries.where(F.col("part") == i).select("key", "value").toArrow()
        keys, values = part["key"].to_numpy().view(np.uint64), part["value"].to_numpy()
        order = np.argsort(keys)
        held = docs.sparkSession.sparkContext.broadcast((keys[order], values[order]))
        search = _search(held, find, earlier[-1] if earlier else None)
        if i < parts - 1:
            earlier.append(f"found in part {i}")
            docs = stored(batches.with_text_columns(
                docs, text_column, f"{batches.quoted(earlier[-1])} binary",
                lambda rows, search=search: [pa.array(search(rows), pa.binary())]))
    return batches.with_text_columns(
        docs, text_column, made, lambda rows: finish(rows, search(rows))).drop(*earlier)
