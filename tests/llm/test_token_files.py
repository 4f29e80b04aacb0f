import os
import random
import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterlens.llm import token_files
from meterlens.llm.token_files import END, Encoder, index_documents, read_documents, vocabulary_text, write_token_files

TEXTS = ["a  b", "a \n b", " x", " ", "", "a\n b", "a \n\n b", "it's 'll  x", "<|endoftext|> a", "a <|endoftext|>b",
         "a\t b \tc", "  x   y", "a b ", "a\0 \0b", "Ġa Ġ", "über ß 漢字 漢字", "word " * 3000, "x" * 5000]
# Spaces between no-break spaces, as in text from web pages.
SPACED = ["a \u00a0 \u00a0 b", "a \u00a0 \u00a0\u00a0 b"]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_words_encode_like_whole_texts(vocabulary):
    encoder = Encoder(vocabulary_text(vocabulary))
    for texts in (TEXTS[:1], TEXTS, TEXTS[::-1], []):
        ids, sizes = encoder.encode(texts)
        whole = encoder.whole(texts)
        assert ids.tolist() == sum(whole, []) and sizes.tolist() == list(map(len, whole))


def test_runs_of_white_space_encode_like_whole_texts(vocabulary):
    encoder, draw = Encoder(vocabulary_text(vocabulary)), random.Random(6)
    signs = ["a", "b", "it's", "7", ",", " ", " ", " ", "\u00a0", "\n", "\t", "\u3000", "\x1f", "\u0120"]
    for texts in ([t] for t in SPACED), [SPACED], ([
            "".join(draw.choices(signs, k=draw.randrange(25))) for _ in range(40)] for _ in range(200)):
        for some in texts:
            ids, sizes = encoder.encode(some)
            whole = encoder.whole(some)
            assert ids.tolist() == sum(whole, []) and sizes.tolist() == list(map(len, whole))


def test_words_are_encoded_once(vocabulary, monkeypatch):
    encoder, spelled = Encoder(vocabulary_text(vocabulary)), []
    spell = encoder.spell
    monkeypatch.setattr(encoder, "spell", lambda words: spelled.extend(words) or spell(words))
    texts = [" ".join(f"w{i}" for i in range(start, start + 50_000)) for start in range(0, 200_000, 50_000)]
    for text in texts * 2:
        encoder.encode([text])
    assert len(spelled) == len(set(spelled)) > 199_000


def test_words_are_encoded_once_whatever_signs_follow(vocabulary, monkeypatch):
    encoder, spelled = Encoder(vocabulary_text(vocabulary)), []
    spell = encoder.spell
    monkeypatch.setattr(encoder, "spell", lambda words: spelled.extend(words) or spell(words))
    signs = [", ", ". ", "! ", "?! ", "...\n", "; "]
    texts = [" " + "".join(f"élan{sign}élan " for sign in signs), " élan's élan\n"]
    ids, _ = encoder.encode(texts)
    assert ids.tolist() == sum(encoder.whole(texts), [])
    assert len([word for word in spelled if "élan" in word]) <= 2


def test_signs_and_letters_encode_like_whole_texts(vocabulary):
    encoder, draw = Encoder(vocabulary_text(vocabulary)), random.Random(8)
    signs = ["a", "Bc", "é", "\u00d7", "\u00f7", "'", "'s", "'ll", "7", ",", "!!", " ", " ", " ", "\n", "\n", "\r", "\t", "\x85", "\u2003", "\u2028",
             "\u2014", "\u201d", "\u0301", "\u0441\u043b", "\u6f22", "\u304b", "\U0001f600", "<|endoftext|>", "<|", "|>"]
    for _ in range(300):
        texts = ["".join(draw.choices(signs, k=draw.randrange(25))) for _ in range(20)]
        ids, sizes = encoder.encode(texts)
        whole = encoder.whole(texts)
        assert ids.tolist() == sum(whole, []) and sizes.tolist() == list(map(len, whole))


def test_frequent_words_are_remembered(vocabulary, monkeypatch):
    monkeypatch.setattr(token_files, "MOST_WORDS", 100)
    encoder, spelled = Encoder(vocabulary_text(vocabulary)), []
    spell = encoder.spell
    monkeypatch.setattr(encoder, "spell", lambda words: spelled.extend(words) or spell(words))
    letters = ["".join(pair) for pair in product("abcdefghijklmnopqrstuvwxyz", repeat=2)]
    for start in range(0, 600, 20):
        texts = [" often " + " ".join(letters[start:start + 20])]
        assert encoder.encode(texts)[0].tolist() == encoder.whole(texts)[0]
    assert spelled.count(" often") == 1 and len(encoder.words) < 200


def test_index_equals_ids_in_order(spark, vocabulary):
    rows = [(i * 7 % 19, t, "x") for i, t in enumerate([*TEXTS, None])]
    documents = spark.createDataFrame(rows, "doc_id long, text string, tokens string")
    index = {r.doc_id: r for r in index_documents(spark, documents, vocabulary).collect()}
    encoder, start = Encoder(vocabulary_text(vocabulary)), 0
    for doc_id, text, _ in sorted(rows, key=lambda r: r[0]):
        ids = [*encoder.whole([text or ""])[0], END]
        assert index[doc_id][1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert index_documents(spark, documents.limit(0), vocabulary).count() == 0
    twice = index_documents(spark, documents.where("doc_id < 3").union(documents.where("doc_id < 3")), vocabulary)
    spans = sorted((r.start, r.n_tokens) for r in twice.collect())
    assert len(spans) == 6 and all(a + n == b for (a, n), (b, _) in zip(spans, spans[1:]))


def test_single_documents_are_read_by_the_filters(spark, vocabulary, tmp_path):
    documents = spark.range(0, 9000, 3).select(F.col("id").alias("doc_id"), F.format_string("text number %d", "id").alias("text"))
    text = vocabulary_text(vocabulary)
    write_token_files(documents, str(tmp_path / "tokens"), text)
    found = read_documents(spark, str(tmp_path / "tokens"), [6, 7, 8997])
    assert "PushedFilters: [In(doc_id" in found._jdf.queryExecution().executedPlan().toString()
    whole = Encoder(text).whole(["text number 6", "text number 8997"])
    assert sorted((r.doc_id, r.tokens) for r in found.collect()) == [(6, whole[0] + [END]), (8997, whole[1] + [END])]
