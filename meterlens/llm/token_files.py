"""Documents as token ids in ORC files, in the order of their ids.

ORC suits token ids: integers are run-length encoded, row indexes and Bloom
filters on the document id let a reader skip stripes, and stripes are read in
parallel.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlens.llm.text_batches import even_parts
from meterlens.session import run_folder

END = 2
SPACE, LINE = "\u0120", "\u010a"  # how byte-level vocabularies write a space and a line feed

# Kinds of characters, told by their bytes.  ``WHITE`` is white space that stands alone, ``ODD`` whatever may be more.
ODD, LETTER, DIGIT, SIGN, APOSTROPHE, OTHER, BLANK, WHITE = range(8)
KIND = np.array([WHITE if 9 <= b <= 13 else BLANK if b == 32 else OTHER if b > 127 else ODD if b < 32 or b == 127 else APOSTROPHE if b == 39 else
                 DIGIT if chr(b).isdigit() else LETTER if chr(b).isalpha() else SIGN for b in range(256)], np.uint8)
BEFORE_BLANK = [(k, BLANK) for k in (LETTER, DIGIT, SIGN, APOSTROPHE, OTHER)]
# Between these the splitter of byte-level vocabularies always cuts; an apostrophe can belong to the letters after it.
CUTS = BEFORE_BLANK + [(k, WHITE) for k, _ in BEFORE_BLANK] + [(WHITE, k) for k in (LETTER, DIGIT, SIGN, APOSTROPHE)] + [
    (LETTER, DIGIT), (LETTER, SIGN), (LETTER, APOSTROPHE), (DIGIT, LETTER), (DIGIT, SIGN), (DIGIT, APOSTROPHE), (SIGN, LETTER), (SIGN, DIGIT),
    (APOSTROPHE, DIGIT)]
SIMPLE = re.compile(r" ?\S+")


def kinds(data: np.ndarray) -> np.ndarray:
    """The kind of each byte of UTF-8 text; all bytes of a character have the same."""
    kind = KIND[data]
    latin = np.flatnonzero(data == 0xC3)
    latin = latin[(data[latin + 1] & 0xDF) != 0x97]  # the signs for times and divided by are left out with two letters
    kind[latin] = kind[latin + 1] = LETTER
    # Characters that are white space, or near it in the table of characters.
    two = np.flatnonzero(data == 0xC2)
    two = two[data[two + 1] <= 0xA0]
    kind[two] = kind[two + 1] = ODD
    three = np.flatnonzero((data >= 0xE1) & (data <= 0xE3))
    first, second, third = (data[three + i] for i in range(3))
    three = three[(first == 0xE1) & ((second == 0x9A) | (second == 0xA0)) | (first == 0xE3) & (second == 0x80) & (third == 0x80)
                  | (first == 0xE2) & ((second == 0x80) & ((third < 0x90) | (third > 0xA7)) | (second == 0x81))]
    kind[three] = kind[three + 1] = kind[three + 2] = ODD
    white = np.flatnonzero(kind == WHITE)
    kind[white[np.isin(kind[white - 1], (ODD, BLANK, WHITE))]] = ODD
    return kind


ORC_OPTIONS = {
    "compression": "zstd",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(16 << 20),
}

# Distinct words whose ids a worker remembers; with more it forgets those that it met only once.
MOST_WORDS = 500_000

ENCODED = 4 << 20  # bytes of text encoded at a time


class Words(dict):
    """Numbers words in the order they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class Encoder:
    """Encodes texts with a byte-level BPE of the tokenizers library, each distinct word once.

    The tokenizer first splits a text into words, each with the space before
    it, and signs.  Where it is sure to cut, texts are cut beforehand, so the
    ids of the parts add up to the ids of the text.  Other vocabularies may
    keep signs and words together; with them texts are cut at spaces only.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        tokens = self.tokenizer.get_vocab()
        self.spaced = np.zeros(max(tokens.values()) + 1, bool)  # ids whose text begins with a space
        self.spaced[[number for token, number in tokens.items() if token.startswith(SPACE)]] = True
        self.line = tokens.get(LINE, -1)
        rules = json.loads(vocabulary)
        splitter = rules.get("pre_tokenizer") or {}
        usual = splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and not rules.get("normalizer")
        self.cuts = np.zeros(64, bool)
        self.cuts[[8 * left + right for left, right in (CUTS if usual else BEFORE_BLANK)]] = True
        self.added = re.compile("|".join(re.escape(t["content"]) for t in rules.get("added_tokens") or []).encode() or b"(?!)")
        self.words = Words()
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int32)  # of all words, one after another
        self.met = np.zeros(0, np.int32)  # how many times each word was looked up

    def forget(self) -> None:
        """Keep the words that were looked up again, if they are few enough."""
        keep = self.met > 1
        keep &= 2 * keep.sum() < MOST_WORDS
        sizes = np.diff(self.ends)
        self.words = Words(zip(compress(self.words, keep), range(len(keep))))
        self.ids, self.ends = self.ids[np.repeat(keep, sizes)], np.concatenate([[0], np.cumsum(sizes[keep])]).astype(np.int32)
        self.met = np.ones(len(self.words), np.int32)

    def whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def spell(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words, one after another, and how many each word has.

        Words without inner white space are encoded as one text: a space or a line feed begins each of them and is nowhere else.
        """
        simple = np.fromiter((SIMPLE.fullmatch(w) is not None for w in words), bool, len(words))
        together = "".join(w if w[0] == " " else "\n" + w for w in compress(words, simple))
        ids = np.array(self.whole([together])[0], np.int32)
        line = ids == self.line
        starts = np.flatnonzero(self.spaced[ids] | line)
        if len(starts) != simple.sum():  # the vocabulary has other tokens that begin with a space
            simple[:] = False
            ids = line = starts = np.zeros(0, np.int32)
        alone = self.whole(list(compress(words, ~simple)))
        sizes = np.zeros(len(words), np.int32)
        sizes[simple] = np.diff(starts, append=len(ids)) - line[starts]
        sizes[~simple] = list(map(len, alone))
        out, owned = np.empty(sizes.sum(), np.int32), np.repeat(simple, sizes)
        out[owned] = ids[line == 0]
        out[~owned] = list(chain.from_iterable(alone))
        return out, sizes

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The words of all texts, one after another, and where in them each text begins and the last one ends."""
        bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
        if bounds[0] == bounds[-1]:
            return pa.array([], pa.string()), np.zeros(len(bounds), np.int64)
        buffer = texts.buffers()[2].slice(bounds[0], bounds[-1] - bounds[0])
        data, bounds = np.frombuffer(buffer, np.uint8), bounds - bounds[0]
        kind = kinds(data)
        cut = np.ones(len(data) + 1, bool)
        cut[1:-1] = self.cuts[8 * kind[:-1] + kind[1:]]
        for found in self.added.finditer(buffer):
            cut[found.start() + 1:found.end()] = False
        cut[bounds] = True
        starts = np.flatnonzero(cut).astype(np.int32)
        return pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), buffer), np.searchsorted(starts, bounds)

    def encode(self, texts: pa.Array | list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and how many each text has."""
        if len(self.words) > MOST_WORDS:
            self.forget()
        if not len(texts):
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        known = len(self.words)
        words, bounds = self.split(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()))
        coded = words.dictionary_encode()
        numbers = np.fromiter(map(self.words.__getitem__, coded.dictionary.to_numpy(zero_copy_only=False)), np.int32, len(coded.dictionary))
        if new := list(islice(self.words, known, None)):
            ids, sizes = self.spell(new)
            self.ids = np.concatenate([self.ids, ids])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes, dtype=np.int32)])
            self.met = np.concatenate([self.met, np.zeros(len(new), np.int32)])
        self.met[numbers] += 1
        indices = coded.indices.to_numpy()
        start, size = self.ends[numbers][indices], (self.ends[numbers + 1] - self.ends[numbers])[indices]
        ends = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
        places = np.repeat(start - ends[:-1], size)
        places += np.arange(len(places), dtype=np.int32)
        return self.ids[places], np.diff(ends[bounds])


@lru_cache(1)
def encoder(vocabulary: str) -> Encoder:
    """The worker's encoder, which keeps the words it has seen for the next task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(vocabulary)


def vocabulary_text(path: str) -> str:
    """The tokenizer file as text; it is a few megabytes and goes along with the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_documents(documents: DataFrame, vocabulary: str, end: int = END) -> DataFrame:
    """``doc_id`` and ``tokens`` of every row, the end id last; a missing text has only that."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in even_parts(batches, ENCODED):
            ids, sizes = encoder(shared.value).encode(part.column("text").fill_null(""))
            ends = np.cumsum(sizes)
            offsets = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.ListArray.from_arrays(offsets, np.insert(ids, ends, end))],
                names=["doc_id", "tokens"])

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, tokens array<int>")


def write_token_files(documents: DataFrame, path: str, vocabulary: str, end: int = END) -> None:
    """Write token ids of ``documents`` as ORC files below ``path``.

    Each file holds one range of document ids and is sorted by them.  Rows
    that repeat an id stand next to each other.
    """
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    encode_documents(ordered, vocabulary, end).write.options(**ORC_OPTIONS).orc(path)


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: ``doc_id, start, n_tokens, ids_crc32``.

    The files are read once, and what was found is kept beside them in
    ``<path>-lengths``.  ``start`` counts the ids of all documents before it.  Running sums are
    taken file by file, and each file is moved on by the total of the files
    before it, of which there is one row each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column("tokens")
            ends = tokens.offsets.to_numpy()
            ids = tokens.values.to_numpy().astype("<u4", copy=False)
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("file"), pa.array(np.diff(ends).astype(np.int64)), pa.array(crc, pa.int64())],
                names=["doc_id", "file", "n_tokens", "ids_crc32"])

    stored = spark.read.orc(path).select("doc_id", "tokens", F.col("_metadata.file_path").alias("file"))
    key = stored.schema["doc_id"].dataType.simpleString()
    stored.mapInArrow(run, f"doc_id {key}, file string, n_tokens bigint, ids_crc32 bigint").write.mode("overwrite").parquet(f"{path}-lengths")
    lengths = spark.read.parquet(f"{path}-lengths")
    files = lengths.groupBy("file").agg(F.min("doc_id").alias("_first"), F.sum("n_tokens").alias("_size"))
    before = Window.orderBy("_first").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select(F.col("file").alias("_file"), F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    running = Window.partitionBy("file").orderBy("doc_id", "n_tokens", "ids_crc32").rowsBetween(
        Window.unboundedPreceding, -1)
    return lengths.withColumn("_before", F.coalesce(F.sum("n_tokens").over(running), F.lit(0))).join(
        starts, F.col("file") == F.col("_file")).select(
        "doc_id", (F.col("_start") + F.col("_before")).alias("start"), "n_tokens", "ids_crc32")


def read_documents(spark: SparkSession, path: str, doc_ids: list) -> DataFrame:
    """``doc_id`` and ``tokens`` of some documents; files and rows are skipped by their indexes and Bloom filters."""
    return spark.read.orc(path).where(F.col("doc_id").isin(doc_ids))


def token_report(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode ``documents``, write the token files and report what reading them back gives.

    ``tokenizer`` is the vocabulary file; by default ``byte_bpe_50k.json`` in
    the folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    return index_documents(spark, spark.read.parquet(f"{folder}/documents.parquet"), tokenizer)


def index_documents(spark: SparkSession, documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write the token files of ``documents`` to a new folder and return their index."""
    vocabulary = vocabulary_text(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    path = run_folder(spark, "tokens")
    write_token_files(documents, path, vocabulary)
    return read_token_index(spark, path)
