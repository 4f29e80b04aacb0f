"""Find credentials in texts: known forms, and strings that look random.

Known forms are found by pattern.  Any other long string is tested against its
inferred encoding: are its characters, and capitals, small letters and other
signs, spread evenly, do high and low ones alternate as often as chance has it,
and are neighbours unrelated?  Words of the text, joined to the length of the
string and spelled as names in that encoding are (``likeThis`` in base64), show
how even ordinary names can look; that gives every string a p-value, and the
false-discovery rate is held per encoding and length.  A string of digits only is
a number: a random one cannot be told from an order number.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlens.session import run_folder

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
VALUE = re.compile(r"[^=]+(?:=+\Z)?")  # between equals signs, with those that fill up the end
PROSE_STEP = 0.28  # what each letter of prose adds to its unevenness
LEAST = 20  # characters of a string that is tested
LONG = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")

# Encodings by the characters they use, the narrowest first.
ENCODINGS = {
    "decimal": "0123456789",
    "hex": "0123456789abcdef",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": "abcdefghijklmnopqrstuvwxyz0123456789",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64url": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
CODES = {name: {c: i for i, c in enumerate(chars)} for name, chars in ENCODINGS.items()}
# Capitals, small letters and other signs of each encoding.
SORTS = {name: np.array([0 if c.isupper() else 1 if c.islower() else 2 for c in chars]) for name, chars in ENCODINGS.items()}

SHORT = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z]{1,19}(?![A-Za-z0-9+/_=-])")
# Stands in for the words of a text that has few.
PROSE = """
    The house at the end of the road had been empty for many years when a family from the city moved in and began to
    repair the roof. Every morning the children walked along the river to school, while their parents painted doors,
    planted trees and talked with the neighbours about the weather, the price of bread and the people who had lived
    there before. Nobody could remember exactly how long the garden had been left to grow wild""".replace(",", "").replace(".", "")
# Pieces of prose for each string.  More than 1 / rate, so that one random string among any number can be told.
PIECES = 40
STEP = 0.25  # width of the bins in which unevenness is counted
FOUND = "doc_id {}, kind string, start bigint, end bigint, length_class int, bin int, word boolean"


def uneven_rows(codes: np.ndarray, encoding: str) -> np.ndarray:
    """How far each row of codes is from random ones of the encoding, in standard deviations.

    The sum of chi-squared tests of the characters and of their sorts, a runs
    test around the middle of the alphabet and the correlation of neighbours.
    """
    (rows, n), k, sorts = codes.shape, len(ENCODINGS[encoding]), SORTS[encoding]
    counts = np.bincount((codes + k * np.arange(rows)[:, None]).ravel(), minlength=rows * k).reshape(rows, k)
    chi = (counts ** 2).sum(axis=1) * k / n - n
    share = np.bincount(sorts, minlength=3) / k
    by_sort = counts @ (sorts[:, None] == np.arange(3))
    freedom = max(1, np.count_nonzero(share) - 1)
    sort_chi = (by_sort[:, share > 0] ** 2 / (share[share > 0] * n)).sum(axis=1) - n
    high = codes >= k / 2
    ones = high.sum(axis=1)
    pairs = 2 * ones * (n - ones)
    spread = pairs * (pairs - n) / (n * n * (n - 1))
    changes = (high[:, 1:] != high[:, :-1]).sum(axis=1)
    runs = np.where(spread > 0, (changes - pairs / n) / np.sqrt(np.where(spread > 0, spread, 1)), np.sqrt(n))
    level = codes - codes.mean(axis=1, keepdims=True)
    serial = (level[:, 1:] * level[:, :-1]).sum(axis=1) / np.maximum((level ** 2).sum(axis=1), 1e-9) * np.sqrt(n)
    return (chi - k + 1) / np.sqrt(2 * (k - 1)) + (sort_chi - freedom) / np.sqrt(2 * freedom) + abs(runs) + abs(serial)


def encoding_of(string: str) -> str | None:
    """The narrowest encoding that has all the characters, or None."""
    return next((n for n, codes in CODES.items() if all(c in codes for c in string.rstrip("="))), None)


def unevenness(string: str) -> float | None:
    """How far a string is from random characters of its encoding; None if no encoding has all the characters."""
    name, string = encoding_of(string), string.rstrip("=")
    if name is None or len(string) < 8:
        return None
    return float(uneven_rows(np.array([[CODES[name][c] for c in string]]), name)[0])


def prose_codes(text: str, encoding: str) -> np.ndarray:
    """The text's short words, one after another, spelled as names are and as codes of the encoding."""
    words = SHORT.findall(text)
    if sum(map(len, words)) < len(PROSE):
        words += PROSE.split()
    spell = {"base32": str.upper, "base36": str.lower}.get(encoding, str.capitalize)
    return np.array([CODES[encoding][c] for c in "".join(map(spell, words))])


def prose_unevenness(prose: np.ndarray, encoding: str, length: int) -> np.ndarray:
    """The unevenness of pieces of prose of that length, begun at even distances; the end is followed by the beginning."""
    starts = np.arange(PIECES) * len(prose) // PIECES
    blocks = np.array_split(starts, min(PIECES, 1 + PIECES * length // 1_000_000))  # about a million letters at a time
    return np.concatenate([uneven_rows(prose[(b[:, None] + np.arange(length)) % len(prose)], encoding) for b in blocks])


def length_class(length: int, encoding: str) -> int:
    """Two classes for each encoding and power of two."""
    bits = length.bit_length()
    return 100 * list(ENCODINGS).index(encoding) + bits * 2 + (length >> bits - 2 & 1)


def known_spans(text: str) -> list[tuple[str, int, int]]:
    """Credentials of known form: kind, start and end in code points."""
    spans = []
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return spans


def long_parts(run: str) -> list[tuple[int, int, float]]:
    """Start, end and unevenness of the strings to test in a run of characters.

    A run is cut at equals signs, so the name in ``name=value`` does not count.
    A part that no encoding holds is cut at the signs that base64 lacks or at
    those that base64url lacks, whichever leaves a string that is further from prose.
    """
    out = []
    for value in VALUE.finditer(run):
        ways = []
        for pattern in (r".+", r"[^_-]+", r"[^+/]+"):
            parts = [(value.start() + m.start(), value.start() + m.end(), unevenness(m[0]))
                     for m in re.finditer(pattern, value[0]) if len(m[0]) >= LEAST]
            ways.append([p for p in parts if p[2] is not None])
            if pattern == ".+" and ways[0]:
                break
        out += min(filter(None, ways), key=lambda parts: min(p[2] - PROSE_STEP * (p[1] - p[0]) for p in parts), default=[])
    return out


def scan(text: str) -> list[tuple[str, int, int, int | None, int | None, bool]]:
    """Known spans, and all long strings with their length class and binned unevenness.

    Each long string comes with pieces of prose of its length and encoding, marked as words.
    One of letters only may be a word as well as a key, so it counts as both.
    """
    spans = known_spans(text)
    longer = []
    for m in LONG.finditer(text):
        for h in HEX.finditer(m[0]):
            spans.append(("hex", m.start() + h.start(), m.start() + h.end()))
        longer += [(m.start() + a, m.start() + b, uneven) for a, b, uneven in long_parts(m[0])]
    out = [(*s, None, None, False) for s in spans]
    prose: dict[str, np.ndarray] = {}
    for start, end, uneven in longer:
        encoding = encoding_of(text[start:end])
        if encoding != "decimal" and all(end <= a or b <= start for _, a, b in spans):
            encoding = "base36" if encoding == "hex" else encoding  # no words are spelled in hex
            size, own = length_class(end - start, encoding), int(np.floor(uneven / STEP))
            out.append(("random", start, end, size, own, False))
            if encoding not in prose:
                prose[encoding] = prose_codes(text, encoding)
            bins = np.floor(prose_unevenness(prose[encoding], encoding, end - start) / STEP).astype(int).tolist()
            bins += [own] * text[start:end].isalpha()
            out += [("random", start, end, size, b, True) for b in bins]
    return out


def scan_texts(documents: DataFrame) -> DataFrame:
    """One row per span that :func:`scan` finds, words included."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, *s) for i, t in enumerate(batch.column("text").to_pylist()) if t for s in scan(t)]
            row, *columns = zip(*found) if found else [()] * 7
            types = [pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row, pa.int64())), *map(pa.array, columns, types)],
                names=["doc_id", "kind", "start", "end", "length_class", "bin", "word"])

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(run, FOUND.format(rows.schema["doc_id"].dataType.simpleString()))


def random_limits(found: DataFrame, rate: float = 0.05) -> DataFrame:
    """Per length class, the highest bin of unevenness that still counts as random.

    In each class the share of words up to a bin is its p-value, and the
    Benjamini-Hochberg rule picks the last bin where strings found up to it,
    times ``rate``, outnumber those expected by chance.  Works on one row per
    class and bin.
    """
    bins = found.where("kind = 'random'").groupBy("length_class", "bin").agg(
        F.sum(F.col("word").cast("long")).alias("words"), F.sum((~F.col("word")).cast("long")).alias("strings"))
    upto = Window.partitionBy("length_class").orderBy("bin")
    whole = Window.partitionBy("length_class")
    p_value = (F.sum("words").over(upto) + 1) / (F.sum("words").over(whole) + 1)
    return bins.withColumns({"_p": p_value, "_found": F.sum("strings").over(upto), "_all": F.sum("strings").over(whole)}).where(
        F.col("_p") * F.col("_all") <= rate * F.col("_found")).groupBy("length_class").agg(F.max("bin").alias("limit"))


def find_secrets(documents: DataFrame, rate: float = 0.05) -> DataFrame:
    """Credentials in every text: ``doc_id, kind, start, end``, in code points, end exclusive.

    Kinds are those of ``KINDS``; ``random`` spans overlap no other kind.  A
    missing text has none.  The texts are read once; the spans found are
    written to the session's shared folder for the second look at them.
    """
    spark = documents.sparkSession
    path = run_folder(spark, "secrets")
    scan_texts(documents).write.parquet(path)
    found = spark.read.parquet(path)
    limits = random_limits(found, rate).withColumnRenamed("length_class", "_class")
    # At most two rows per encoding and power of two of the length.
    return found.where("not word").join(F.broadcast(limits), F.col("length_class") == F.col("_class"), "left").where(
        (F.col("kind") != "random") | (F.col("bin") <= F.col("limit"))).select("doc_id", "kind", "start", "end")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of credentials for every document of ``documents``."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    place = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    spans = find_secrets(documents).groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct("start", place.alias("place"), "kind", "end"))).alias("_spans"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = F.filter("_spans", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("_spans", lambda s: s["kind"] == kind)).cast("long")
    none = F.array().cast(spans.schema["_spans"].dataType)
    return documents.select("doc_id").join(spans, "doc_id", "left").withColumn("_spans", F.coalesce("_spans", none)).select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(written(known), 256).alias("base_sha256"), written(F.col("_spans")).alias("spans"))
