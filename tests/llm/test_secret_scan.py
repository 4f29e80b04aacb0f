import base64
import random
import re

import pytest

from meterlens.llm.secret_scan import find_secrets, scan, secret_report, unevenness

# All credentials here are made up for the test.
TEXTS = [
    'Password = "abc/def+123" and token:short then API_KEY: x-y_z.w=12', "token=secret:longenoughvalue", "AKIAABCDEFGH1234 AKIASHORT",
    "deadbeef" * 5 + "G" + "0" * 31, "SECRET':'aaaaaaaa' ſecret=aaaaaaaaaa paßword=12345678", "é🙂 passwd  : 12345678é", "", None, "apikey=....api_key=12345678",
]


def plain(text):
    """The three known forms, each pattern run as it is described."""
    out = []
    key = "(" + "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in w) for w in ("password", "passwd", "secret", "token")) + "|[aA][pP][iI]_?[kK][eE][yY])"
    for m in re.finditer(key + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text or ""):
        out += [("assign", *m.span())] if len(m[2]) >= 8 else []
    for kind, pattern, least in (("access", "AKIA[A-Z0-9]+", 16), ("hex", "[0-9a-f]+", 32)):
        out += [(kind, *m.span()) for m in re.finditer(pattern, text or "") if len(m[0]) >= least]
    return sorted(out)


@pytest.mark.parametrize("text", TEXTS)
def test_known_forms_equal_plain_patterns(text):
    assert sorted(s[:3] for s in scan(text or "") if s[0] != "random") == plain(text)


def test_random_strings_look_even():
    draw = random.Random(3)
    secret = lambda n: base64.b64encode(draw.randbytes(n)).decode()
    word = lambda n: "".join(draw.choices("etaoinshrdlu", [12, 9, 8, 8, 7, 7, 6, 6, 6, 4, 4, 3], k=n))
    assert sum(unevenness(secret(30)) < unevenness(word(40)) for _ in range(200)) > 190


def test_random_spans_are_added(spark):
    draw = random.Random(5)
    word = lambda n: "".join(draw.choices("etaoinshrdlu", [12, 9, 8, 8, 7, 7, 6, 6, 6, 4, 4, 3], k=n))
    hidden = [base64.b64encode(draw.randbytes(30)).decode() for _ in range(30)]
    texts = [f"{word(40)} {word(6)} {h} {word(5)}" if h else word(40) for h in hidden + [None] * 400]
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, None])], "doc_id long, text string, kind string")
    found = find_secrets(documents).collect()
    right = sum(texts[r.doc_id][r.start:r.end] == hidden[r.doc_id] for r in found if r.doc_id < 30)
    assert right >= 24 and len(found) - right <= 4
    assert find_secrets(documents.limit(0)).count() == 0


def test_random_keys_are_found_without_long_words(spark):
    draw = random.Random(7)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(draw.choices(letters, k=n)) for n in (40, 64)]
    texts = [f"please use {k} for the upload" for k in keys] + ["nothing but short words here"] * 20
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(texts[r.doc_id][r.start:r.end] for r in find_secrets(documents).collect()) == sorted(keys)


def test_random_parts_of_longer_runs_are_found(spark):
    draw = random.Random(9)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
    key = lambda signs: "".join(draw.choices(letters + signs, k=23)) + signs[-1] + "".join(draw.choices(letters + signs, k=24))
    forms = {"CLIENT_KEY={}": key("0123456789"), "/some/page?sig={}": key("0123456789-_"), "path/{}": key("0123456789_-"),
             "my-own_{}": key("0123456789+/"), "{}": key("xyz"), "CLIENT_ID={}==": key("0123456789")}
    texts = [f"please open {form.format(k)} for the upload" for form, k in forms.items()]
    texts += ["see the some/long-path_to/ordinary-pages_of/the-house for more"] * 20
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted(texts[r.doc_id][r.start:r.end].rstrip("=") for r in find_secrets(documents).collect())
    assert found == sorted(forms.values())


def test_names_and_numbers_are_no_secrets(spark):
    draw = random.Random(11)
    upper, lower, digits = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
    parts = """customer invoice manager payment order status report service account shipping address total amount monthly
        default factory builder handler request response session window layout module record update history balance""".split()
    joins = [lambda w: "".join(map(str.capitalize, w)), "_".join, "-".join, lambda w: "_".join(w).upper(),
             lambda w: w[0] + "".join(map(str.capitalize, w[1:])), lambda w: "".join(w), lambda w: "".join(w).upper()]
    names = [joins[i % len(joins)](draw.sample(parts, 4)) for i in range(700)]
    numbers = ["".join(draw.choices(digits, k=draw.randint(20, 30))) for _ in range(300)]
    keys = ["".join(draw.choices(letters, k=draw.randint(20, 64))) for letters in (
        upper + lower + digits + "+/", upper + lower + digits, lower + digits, upper + lower + digits + "-_") for _ in range(75)]
    texts = [f"please open {x} for the upload of all the papers" for x in keys + names + numbers]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id for r in find_secrets(documents).collect()}
    missed, wrong = [k for i, k in enumerate(keys) if i not in found], [texts[i].split()[2] for i in found if i >= len(keys)]
    assert len(missed) <= 0.1 * len(keys), missed
    assert len(wrong) <= 0.05 * len(names + numbers), wrong


def test_report_has_every_document(spark, tables):
    report = secret_report(spark, tables)
    assert report.count() == spark.read.parquet(f"{tables}/documents.parquet").count()
