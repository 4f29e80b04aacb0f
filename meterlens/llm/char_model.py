"""Character language models over a small alphabet, counted by Spark from all rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Alphabet:
    """Maps characters to small numbers: 0 is a border between words, the last one any other letter.

    Characters beyond Latin-1 count as borders.
    """

    def __init__(self, characters: str):
        self.size = len(characters) + 2
        other = self.size - 1
        self.table = bytes(characters.find(chr(i)) + 1 or (other if i >= 0xC0 else 0) for i in range(256))

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(text.encode("latin-1", "replace").translate(self.table), np.uint8)


def grams(codes: np.ndarray, order: int, size: int) -> np.ndarray:
    """Numbers of all runs of ``order`` codes; the first codes are preceded by borders."""
    padded = np.concatenate([np.zeros(order - 1, np.int32), codes.astype(np.int32)])
    out = padded[:len(codes)]
    for i in range(1, order):
        out = out * size + padded[i:i + len(codes)]
    return out


def count_grams(rows: DataFrame, text: Column, alphabet: Alphabet, order: int, group: Column | None = None) -> dict:
    """Counts of all runs of ``order`` characters in lower-cased ``text``, per value of ``group``.

    Returns arrays of ``order`` dimensions.  Tasks add up their own rows first,
    so at most ``alphabet.size ** order`` numbers per group leave a task or
    reach the driver.  Rows without text or group are left out.
    """
    size = alphabet.size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, groups = (batch.column(i).to_pylist() for i in (0, 1))
            for g in set(groups):
                found = [grams(alphabet.encode(t.lower() + "\n"), order, size) for t, own in zip(texts, groups) if own == g]
                sums[g] = sums.get(g, 0) + np.bincount(np.concatenate(found), minlength=size ** order)
        for g, counted in sums.items():
            seen = np.flatnonzero(counted)
            yield pa.RecordBatch.from_arrays([pa.array([g] * len(seen)), pa.array(seen), pa.array(counted[seen])],
                                             names=["group", "gram", "n"])

    rows = rows.select(text.alias("text"), (F.lit("all") if group is None else group.cast("string")).alias("group"))
    counts = rows.dropna().mapInArrow(run, "group string, gram bigint, n bigint").groupBy("group", "gram").agg(F.sum("n").alias("n"))
    out: dict[str, np.ndarray] = {}
    for row in counts.toLocalIterator():
        out.setdefault(row["group"], np.zeros(size ** order, np.int64))[row["gram"]] = row["n"]
    return {g: n.reshape((size,) * order) for g, n in out.items()}


def log_chances(counts: np.ndarray) -> np.ndarray:
    """Log-probability of each character after those before it, in the shape of ``counts``.

    Contexts vary in length: each one passes to the next shorter one the more
    weight, the fewer characters and the more different ones it has seen.
    """
    shorter = np.full(counts.shape[-1], 1 / counts.shape[-1])
    for drop in range(counts.ndim - 1, -1, -1):
        seen = counts.sum(axis=tuple(range(drop)))
        passed = np.maximum((seen > 0).sum(axis=-1, keepdims=True), 1)
        shorter = (seen + passed * shorter) / (seen.sum(axis=-1, keepdims=True) + passed)
    return np.log(shorter)
