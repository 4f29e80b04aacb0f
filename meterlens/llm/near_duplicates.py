"""Group documents that are copies or near copies of each other.

Candidates are found by runs of five words (shingles), each told apart from its
earlier occurrences in the text.  A sketch takes a few shingles of least hash
and keeps their order in the text, so equal sketches mean a high edit
similarity; 12 independent sketches find candidates.  Candidates are verified
by aligning their words within a band, shared shingles first and then the words
between them, and verified links are joined to classes.  All texts of a sketch are first compared with two of them, which
joins most groups at little cost; those still apart are then compared in full.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm.hash_bits import has_bit, hash_bits
from meterlens.session import run_folder

SHINGLE = 5
SIMILAR = 0.8  # aligned words over the words of the longer text
TAKEN, SKETCHES = 3, 12
BLOCK = 512  # texts of one sketch that a task compares with as many others at a time
MOST_WORDS = 500_000  # distinct words a task remembers; with more it starts anew


class WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) > MOST_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        return value


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def numbered(codes: np.ndarray) -> np.ndarray:
    """The codes with repeated ones told apart by their number, so that no two are alike."""
    out = mix(codes)
    order = np.argsort(out, kind="stable")
    same = np.concatenate([[False], out[order][1:] == out[order][:-1]])
    if same.any():
        place = np.arange(len(out))
        first = np.maximum.accumulate(np.where(same, 0, place))
        out[order] = mix(out[order] + (place - first).astype(np.uint64))
    return out


class Text:
    """Hashes of a text's words, and of its shingles, no two of which are alike.

    A text of fewer than five words is one shingle; one without words has none.
    """

    def __init__(self, text: str, hashes: WordHashes):
        found = text.lower().split()
        self.words = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
        self.size = min(SHINGLE, len(found))  # words in a shingle
        runs = np.zeros(len(found) - self.size + 1 if found else 0, np.uint64)
        for i in range(self.size):
            runs = runs * np.uint64(0x100000001B3) + self.words[i:i + len(runs)]
        self.shingles = numbered(runs) if found else runs


SEEDS = mix(np.arange(1, SKETCHES + 1, dtype=np.uint64))[:, None]


def sketches(hashes: np.ndarray) -> np.ndarray:
    """One number per sketch, made of its shingles of least hash in the order of the text."""
    taken = min(TAKEN, len(hashes))
    if len(hashes) > taken:
        chosen = np.sort(np.argpartition(mix(hashes ^ SEEDS), taken - 1, axis=1)[:, :taken], axis=1)
    else:
        chosen = np.tile(np.arange(taken), (SKETCHES, 1))
    out = SEEDS[:, 0].copy()
    for i in range(taken):
        out = mix(out * np.uint64(3) + hashes[chosen[:, i]])
    return out.view(np.int64)


def longest_rise(numbers: np.ndarray) -> np.ndarray:
    """Places of a longest rising subsequence."""
    if (numbers[1:] > numbers[:-1]).all():
        return np.arange(len(numbers))
    ends, last, before = [], [], []  # by length: least last number, its place; per place the one before it
    for place, number in enumerate(numbers.tolist()):
        at = bisect_left(ends, number)
        before.append(last[at - 1] if at else -1)
        ends[at:at + 1], last[at:at + 1] = [number], [place]
    out = [last[-1]]
    while before[out[-1]] >= 0:
        out.append(before[out[-1]])
    return np.array(out[::-1])


def similar(a: Text, b: Text, least: float = SIMILAR) -> bool:
    """Whether at least ``least`` of the longer text's words align with words of the other one.

    Shared shingles in rising order are aligned first.  Texts that similar
    shift by at most ``1 - least`` of the longer one, which is the width of the
    band.  Then the words between these shingles are, so the count is never
    above that of the best alignment.
    """
    wanted = least * max(len(a.words), len(b.words))
    if min(len(a.words), len(b.words)) < wanted or a.size != b.size:
        return False
    _, in_a, in_b = np.intersect1d(a.shingles, b.shingles, assume_unique=True, return_indices=True)
    order = np.argsort(in_a)
    in_a, in_b = in_a[order], in_b[order]
    near = np.abs(in_a - in_b) <= (1 - least) * max(len(a.words), len(b.words)) + 1
    in_a, in_b = in_a[near], in_b[near]
    if not len(in_a):
        return False
    kept = longest_rise(in_b)
    in_a, in_b = in_a[kept], in_b[kept]
    return aligned_words(a.words, b.words, in_a, in_b) >= wanted


def aligned_words(a: np.ndarray, b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray) -> int:
    """Words of ``a`` that align with equal ones of ``b``, given places of aligned shingles.

    From one of these places to the next, words keep the shift of the first
    one up to some word and have the shift of the second one from there on.
    """
    place, shift = np.arange(len(a)), in_b - in_a
    part = np.searchsorted(in_a, place, "right") - 1  # -1 before the first aligned shingle
    following = np.minimum(part + 1, len(in_a) - 1)

    def equal(shifts: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        other = place + shifts
        inside = (other >= low) & (other < high)
        return np.append(0, np.cumsum(inside & (a == b[np.where(inside, other, 0)])))

    first = equal(shift[part.clip(0)], np.where(part < 0, 0, in_b[part]), np.append(in_b[1:], len(b))[part.clip(0)])
    second = equal(shift[following], np.where(part < 0, 0, in_b[part]), np.append(in_b, len(b))[part + 1])
    ends = np.append(in_a[1:], len(a))
    switch = place[in_a[0]:]  # the first word with the second shift
    here = part[switch]
    skipped = np.maximum(0, shift[here] - shift[following[switch]])
    counts = first[switch] + second[ends[here]] - second[np.minimum(switch + skipped, ends[here])]
    best = np.maximum(np.maximum.reduceat(counts, in_a - in_a[0]), first[ends])
    return int((best - first[in_a]).sum() + second[in_a[0]])


def sketch_texts(documents: DataFrame) -> DataFrame:
    """``doc_id``, a digest of the text and its sketches; rows without text are left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for batch in batches:
            texts = batch.column("text").to_pylist()
            found = [sketches(h) if len(h := Text(t, words).shingles) else [] for t in texts]
            digest = [xxhash.xxh3_128_digest(t.encode("utf-8", "surrogatepass")) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(digest, pa.binary()), pa.array(found, pa.list_(pa.int64()))],
                names=["doc_id", "digest", "sketches"])

    return documents.select("doc_id", "text").where("text is not null").mapInArrow(
        run, "doc_id bigint, digest binary, sketches array<bigint>")


def sketch_members(texts: DataFrame) -> DataFrame:
    """``number, sketch, doc_id`` of texts with an equal sketch, how many have it (``size``) and its hubs ``low, high``.

    Hubs are the first and the last text by a hash of the id.
    """
    shared = texts.select("doc_id", F.posexplode("sketches").alias("number", "sketch"))
    order = F.struct(F.xxhash64("doc_id"), "doc_id")
    hubs = shared.groupBy("number", "sketch").agg(
        F.min(order).alias("low"), F.max(order).alias("high"), F.count(F.lit(1)).alias("size")).where("low != high").select(
        "number", "sketch", "size", F.col("low.doc_id").alias("low"), F.col("high.doc_id").alias("high"))
    return shared.join(hubs, ["number", "sketch"])


def hub_pairs(members: DataFrame) -> DataFrame:
    """Pairs ``hub, doc_id`` of texts with the hubs of their sketches; they grow with the texts, not with the square of a group."""
    return members.select("doc_id", F.explode(F.array("low", "high")).alias("hub")).where("doc_id != hub").select(
        F.greatest("hub", "doc_id").alias("doc_id"), F.least("hub", "doc_id").alias("hub")).distinct()


def verify(pairs: DataFrame, documents: DataFrame, path: str) -> DataFrame:
    """The pairs whose texts are similar.

    Texts in pairs are few against all; they are written below ``path`` once
    and joined from there.  They are told by bits of their ids, so that the
    texts of all documents need not be exchanged; a few others may come along.
    """
    pairs.write.parquet(f"{path}/pairs")
    pairs = documents.sparkSession.read.parquet(f"{path}/pairs")
    ids = pairs.select(F.explode(F.array("hub", "doc_id")).alias("doc_id"))
    paired = hash_bits(ids.select(F.xxhash64("doc_id").alias("hash")), "hash").scalar()
    documents.select("doc_id", "text").where(has_bit(paired, F.xxhash64("doc_id"))).write.parquet(f"{path}/texts")
    texts = documents.sparkSession.read.parquet(f"{path}/texts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, last, hub = WordHashes(), None, None
        for batch in batches:
            keep = []
            for i in range(batch.num_rows):  # rows of one hub mostly follow each other
                if last != (last := batch.column("hub")[i].as_py()) or hub is None:
                    hub = Text(batch.column("hub_text")[i].as_py(), words)
                keep.append(similar(hub, Text(batch.column("text")[i].as_py(), words)))
            yield batch.select(["hub", "doc_id"]).filter(pa.array(keep, pa.bool_()))

    return pairs.join(texts, "doc_id").join(
        texts.select(F.col("doc_id").alias("hub"), F.col("text").alias("hub_text")), "hub").select(
        "hub", "doc_id", "text", "hub_text").mapInArrow(run, "hub bigint, doc_id bigint")


def block_links(block: pa.Table, words: WordHashes) -> pa.Table:
    """Links between similar texts of different classes, each ``loose`` row against the other rows.

    Common words are counted for one text against all others at once, and
    only pairs with enough of them are aligned.  A link makes one class of two,
    so no further pair of these is aligned.  Pairs that an earlier sketch
    brings together are left to it.
    """
    number, links = block["number"][0].as_py(), []
    ids, classes, loose, main = (block[c].to_numpy() for c in ("doc_id", "class_id", "loose", "main"))
    classes = classes.copy()
    found = [Text(t, words) for t in block["text"].to_pylist()]
    drawn, sizes = np.array([sketches(t.shingles) for t in found]), np.array([len(t.words) for t in found])
    starts = np.cumsum(sizes) - sizes
    codes = np.unique(np.concatenate([numbered(t.words) for t in found]), return_inverse=True)[1]
    for a in np.flatnonzero(loose):
        held = np.zeros(len(codes), bool)
        held[codes[starts[a]:starts[a] + sizes[a]]] = True
        shared = np.add.reduceat(held[codes], starts, dtype=np.int64)
        alike = (shared >= SIMILAR * np.maximum(sizes, sizes[a])) & ~loose & (main | (ids > ids[a]))
        for b in np.flatnonzero(alike & ((drawn == drawn[a]).argmax(axis=1) == number)):
            if classes[a] != classes[b] and similar(found[a], found[b]):
                classes[classes == classes[b]] = classes[a]
                links.append(sorted((int(ids[a]), int(ids[b]))))
    hub, doc_id = zip(*links) if links else ((), ())
    return pa.table({"hub": pa.array(hub, pa.int64()), "doc_id": pa.array(doc_id, pa.int64())})


def links_between_classes(members: DataFrame, linked: DataFrame, texts: DataFrame) -> DataFrame:
    """Links ``hub, doc_id`` among texts of one sketch that are in different classes of ``linked``.

    The texts outside a sketch's largest class are compared with all texts of
    the sketch but its hubs, which have been.  Both sides are dealt into
    blocks, so a task holds few texts however many have the sketch.
    """
    sketch = ["number", "sketch"]
    rest = members.where("size > 3 and doc_id != low and doc_id != high").select(*sketch, "doc_id").join(
        linked, "doc_id", "left").withColumn("class_id", F.coalesce("class_id", "doc_id"))
    groups = rest.groupBy(*sketch, "class_id").agg(F.count(F.lit(1)).alias("n")).groupBy(*sketch).agg(
        F.sum("n").alias("all"), F.max(F.struct("n", "class_id")).alias("most")).where("all > most.n").select(
        *sketch, F.col("most.class_id").alias("_main"), F.ceil((F.col("all") - F.col("most.n")) / BLOCK).alias("_rows"),
        F.ceil(F.col("all") / BLOCK).alias("_columns"))
    rest = rest.join(groups, sketch).withColumn("main", F.col("class_id") == F.col("_main"))
    dealt = lambda blocks: F.pmod(F.xxhash64("doc_id"), F.col(blocks))
    each = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))
    kept = [*sketch, "doc_id", "class_id", "main"]
    loose = rest.where("not main").select(*kept, F.lit(True).alias("loose"), dealt("_rows").alias("row"), each("_columns").alias("column"))
    others = rest.select(*kept, F.lit(False).alias("loose"), each("_rows").alias("row"), dealt("_columns").alias("column"))
    words = WordHashes()
    return loose.union(others).join(texts, "doc_id").groupBy(*sketch, "row", "column").applyInArrow(
        lambda block: block_links(block, words), "hub bigint, doc_id bigint")


def components(links: DataFrame) -> DataFrame:
    """``doc_id, class_id`` for every linked document that is not the least of its component.

    ``links`` are pairs ``hub < doc_id``.  Alternately each node's larger and
    smaller neighbours are linked to its least neighbour, until nothing
    changes; then every node hangs on the least node of its component.
    """
    def star(edges: DataFrame, near: DataFrame) -> DataFrame:
        """Link the neighbours ``near`` has for a node to the node's least neighbour or itself."""
        least = edges.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
        return near.join(least, "node").where("other != least").select(
            F.col("other").alias("doc_id"), F.col("least").alias("hub"))

    links, state = links.select("doc_id", "hub").distinct().checkpoint(), None
    while state != (state := links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("doc_id", "hub"))).first()):
        down = links.select(F.col("doc_id").alias("node"), F.col("hub").alias("other"))
        both = down.union(links.select(F.col("hub").alias("node"), F.col("doc_id").alias("other")))
        links = star(both, both.where("other > node")).distinct()
        down = links.select(F.col("doc_id").alias("node"), F.col("hub").alias("other"))
        least = down.groupBy("node").agg(F.min("other").alias("hub")).select(F.col("node").alias("doc_id"), "hub")
        links = star(down, down).union(least).distinct().checkpoint()
    return links.select("doc_id", F.col("hub").alias("class_id"))


def duplicate_classes(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id``, the least id of its class, for every row of ``documents``.

    Equal texts are of one class, empty ones too; a document without text is a
    class of its own.  Rows that repeat an id are one document.
    """
    spark = documents.sparkSession
    path = run_folder(spark, "near-duplicates")
    sketch_texts(documents).write.parquet(f"{path}/sketches")
    sketched = spark.read.parquet(f"{path}/sketches")
    texts = sketched.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.any_value("sketches").alias("sketches"))
    sketch_members(texts).write.parquet(f"{path}/members")
    members = spark.read.parquet(f"{path}/members")
    linked = components(verify(hub_pairs(members), documents, path))
    more = links_between_classes(members, linked, spark.read.parquet(f"{path}/texts")).checkpoint()
    if not more.isEmpty():
        linked = components(linked.select(F.col("class_id").alias("hub"), "doc_id").union(more))
    linked = linked.select(F.col("doc_id").alias("copy"), "class_id")
    first = texts.select("digest", F.col("doc_id").alias("copy")).join(linked, "copy", "left").select(
        "digest", F.coalesce("class_id", "copy").alias("class_id"))
    classes = sketched.select("doc_id", "digest").join(first, "digest").select("doc_id", "class_id")
    return classes.union(documents.where("text is null").select("doc_id", F.col("doc_id").alias("class_id")))


def drop_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each class, that of the least id; columns unchanged.

    Rows alike in id and text are one document.  Texts that share an id or
    have none are documents of their own.
    """
    key = F.xxhash64("doc_id", "text")
    rows = documents.select(key.alias("doc_id"), "text", F.col("doc_id").alias("id"))
    classes = duplicate_classes(rows).join(rows.select("doc_id", "id").distinct(), "doc_id")
    kept = classes.groupBy("class_id").agg(F.min(F.struct("id", "doc_id")).alias("first")).select(F.col("first.doc_id").alias("_kept"))
    return documents.withColumn("_key", key).join(kept, F.col("_key") == F.col("_kept"), "left_semi").dropDuplicates(["_key"]).drop("_key")


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """The class of every document of ``documents``."""
    return duplicate_classes(spark.read.parquet(f"{folder}/documents.parquet"))
