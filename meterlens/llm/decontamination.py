"""Find passages of benchmark texts in training documents.

Benchmark texts are cut into windows of 13 consecutive words; a shorter text
is one window.  Each shard of documents, a task's whole share or so much of it as
memory allows, gets an FM-index of its own, in which all windows are searched
at once; overlapping occurrences merge into spans, which can be cut out.
Only stretches of benchmark words that are as long as the shortest window can
hold one, so only those are indexed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm.phrase_index import PhraseIndex

WINDOW = 13
# Word characters after A-Z became a-z: digits, a-z and all beyond ASCII.  The
# same class fits UTF-8 bytes, where every byte of such a character is above 7F.
WORD_BYTES = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WORD_TEXT = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

# Each task holds all windows, so the benchmark's size is checked.
MOST_BENCHMARK_CHARS = 100_000_000

# Texts indexed together take at most so many bytes, or are one Arrow batch.
SHARD_BYTES = 1 << 25

FOUND = "doc_id {}, n_words bigint, n_hit bigint, items array<string>, spans array<struct<start:bigint, end:bigint>>"


def words_of(text: str | None) -> list[bytes]:
    return WORD_BYTES.findall((text or "").encode("utf-8", "surrogatepass").lower())


@dataclass
class Windows:
    """The distinct windows of a benchmark: word numbers, lengths and the items each one is in."""

    words: dict[bytes, int] = field(default_factory=dict)
    phrases: np.ndarray | None = None
    lengths: np.ndarray | None = None
    items: list[list[str]] = field(default_factory=list)

    @classmethod
    def of(cls, benchmark: list[tuple[str, str | None]]) -> Windows:
        out, items = cls(), {}
        for item, text in benchmark:
            numbers = [out.words.setdefault(w, len(out.words) + 1) for w in words_of(text)]
            for i in range(max(1, len(numbers) - WINDOW + 1) if numbers else 0):
                items.setdefault(tuple(numbers[i:i + WINDOW]), set()).update([] if item is None else [item])
        out.lengths = np.array([len(w) for w in items], np.int64)
        out.phrases = np.array([(0,) * (WINDOW - len(w)) + w for w in items], np.int64).reshape(-1, WINDOW)
        out.items = [sorted(x) for x in items.values()]
        return out


@dataclass
class Hits:
    """What was found in one batch, by document: counts, items and merged ranges of word numbers."""

    n_words: np.ndarray
    n_hit: np.ndarray
    items: list[list[str]]
    ranges: list[list[tuple[int, int]]]

    def contaminated(self) -> np.ndarray:
        """At least a twentieth of the words lie in benchmark windows."""
        return (self.n_hit > 0) & (20 * self.n_hit >= self.n_words)


def search(texts: list[str | None], windows: Windows) -> Hits:
    """Search all windows in all texts by one index."""
    n_words = np.zeros(len(texts), np.int64)
    number, shortest = windows.words.get, int(windows.lengths.min()) if len(windows.lengths) else 0
    parts, owner, begins = [], [], []  # stretches of benchmark words; their document and first word
    for i, text in enumerate(texts):
        words = words_of(text)
        n_words[i] = len(words)
        if len(words) < shortest or not shortest:
            continue
        numbers = np.fromiter(map(number, words, repeat(0)), np.int32, len(words))
        gaps = np.flatnonzero(np.concatenate([[True], numbers == 0, [True]])) - 1
        for k in np.flatnonzero(np.diff(gaps) > shortest):
            begin = int(gaps[k]) + 1
            parts += [numbers[begin:gaps[k + 1]], np.zeros(1, np.int32)]
            owner.append(i)
            begins.append(begin)
    out = Hits(n_words, np.zeros(len(texts), np.int64), [[] for _ in texts], [[] for _ in texts])
    if not parts:
        return out
    owner, begins = np.array(owner), np.array(begins)
    starts = np.cumsum([0] + [len(a) + 1 for a in parts[::2]])[:-1]
    symbols = np.concatenate(parts)
    phrase, place = PhraseIndex(symbols).find(windows.phrases, windows.lengths)
    edges = np.bincount(place, minlength=len(symbols) + 1) - np.bincount(
        place + windows.lengths[phrase], minlength=len(symbols) + 1)
    hit = np.concatenate([[0], np.cumsum(edges) > 0, [0]]).astype(np.int8)
    for begin, end in zip(np.flatnonzero(np.diff(hit) == 1), np.flatnonzero(np.diff(hit) == -1)):
        part = np.searchsorted(starts, begin, "right") - 1
        first = int(begins[part] + begin - starts[part])
        out.ranges[owner[part]].append((first, first + int(end - begin)))
        out.n_hit[owner[part]] += end - begin
    document = owner[np.searchsorted(starts, place, "right") - 1]
    pairs = np.unique(document * len(windows.phrases) + phrase)
    found: dict[int, set[str]] = {}
    for pair in pairs.tolist():
        i, window = divmod(pair, len(windows.phrases))
        found.setdefault(i, set()).update(windows.items[window])
    for i, items in found.items():
        out.items[i] = sorted(items)
    return out


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join consecutive batches up to ``SHARD_BYTES``."""
    joined, size = [], 0
    for batch in batches:
        if joined and size + batch.nbytes > SHARD_BYTES:
            yield pa.Table.from_batches(joined)
            joined, size = [], 0
        joined.append(batch)
        size += batch.nbytes
    if joined:
        yield pa.Table.from_batches(joined)


def text_spans(text: str | None, ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges of word numbers as code points of the text."""
    if not ranges:
        return []
    words = [m.span() for m in WORD_TEXT.finditer(text)]
    return [(words[a][0], words[b - 1][1]) for a, b in ranges]


def cut(text: str | None, spans: list[tuple[int, int]]) -> str | None:
    """The text without its spans, which are in order and apart."""
    if not spans:
        return text
    ends = [0, *(end for _, end in spans)]
    return "".join(text[a:b] for a, b in zip(ends, [*(start for start, _ in spans), len(text)]))


def read_windows(benchmark: DataFrame) -> Windows:
    """The windows of ``benchmark`` (``item_id, text``), after a check of its size."""
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    if size > MOST_BENCHMARK_CHARS:
        raise ValueError(f"the benchmark has {size} characters; search at most {MOST_BENCHMARK_CHARS} at a time")
    return Windows.of([tuple(r) for r in benchmark.select(F.col("item_id").cast("string"), "text").collect()])


def find_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark passages in every document.

    Returns per row of ``documents``: ``doc_id``, ``n_words``, ``n_hit`` (words
    inside any window's occurrence), ``items`` (ids of the benchmark texts with
    windows here, sorted as text) and ``spans`` (merged, in code points, end
    exclusive).  A missing text has no words.  Repeated rows each get their
    result; an empty benchmark gives no hits.  A benchmark text without an id
    hits words but is not among the items.
    """
    shared = documents.sparkSession.sparkContext.broadcast(read_windows(benchmark))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches):
            texts = shard["text"].to_pylist()
            hits = search(texts, shared.value)
            spans = [[{"start": start, "end": end} for start, end in text_spans(*found)] for found in zip(texts, hits.ranges)]
            yield from pa.table({
                "doc_id": shard["doc_id"], "n_words": hits.n_words, "n_hit": hits.n_hit,
                "items": pa.array(hits.items, pa.list_(pa.string())),
                "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))}).to_batches()

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(run, FOUND.format(rows.schema["doc_id"].dataType.simpleString()))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those of which a twentieth or more is benchmark text.

    Passages found in the others are cut out of their ``text``; all other
    columns and texts are unchanged.
    """
    shared = documents.sparkSession.sparkContext.broadcast(read_windows(benchmark))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches):
            texts = shard["text"].to_pylist()
            hits = search(texts, shared.value)
            if hits.n_hit.any():
                place = shard.schema.get_field_index("text")
                clean = [cut(text, text_spans(text, ranges)) for text, ranges in zip(texts, hits.ranges)]
                shard = shard.set_column(place, shard.schema.field(place), pa.array(clean, shard.schema.field(place).type))
            yield from shard.filter(pa.array(~hits.contaminated())).to_batches()

    return documents.mapInArrow(run, documents.schema)


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Share of benchmark text in every document of ``documents``, with a digest of the items found."""
    found = find_passages(spark.read.parquet(f"{folder}/documents.parquet"),
                          spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"), "spans")
