"""Personal data: the patterns against plain regular expressions, the trees on held-out made texts."""

import random
import re

import pytest

from ratewise.llm import personal_data as pd
from ratewise.llm.personal_examples import ExampleMaker, luhn_sum

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    out = []
    for order, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(x) <= 255 for x in re.findall("[0-9]+", m[0])),
                "card": 14 <= len(digits) <= 19 and luhn_sum(digits) == 0, "phone": 10 <= len(digits) <= 15}[kind]:
                out.append((m.start(), order, kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(out)]


@pytest.fixture(scope="module")
def finder(spark):
    return pd.fit_finder(spark)


def test_patterns_equal_plain_expressions():
    maker = random.Random(4)
    texts = ["".join(maker.choices(alphabet, k=maker.randint(1, 80))) for alphabet in
             ("ab.@_-1é ", "0125.. ", "0145 -\n", "+12 ().-x5") for _ in range(3000)]
    texts += ["4111 1111-1111 1111", "a@b.cc_d@e.ff@g.hh", "x@b@c.dd", "1.2.3.4.5.6.7.8", "000255.1.1.1 256.1.1.1", "+1 (201) 555-0123"]
    texts += [ExampleMaker(seed).example()[0] for seed in range(2000)]
    assert sum(bool(plain_spans(t)) for t in texts) > 1500
    for text in texts:
        assert pd.pattern_spans(text) == plain_spans(text)


def test_added_spans_are_right_in_held_out_texts(finder):
    examples = [ExampleMaker(seed).example() for seed in range(10**6, 10**6 + 2000)]
    right = found = both = 0
    for (text, own), (base, spans) in zip(examples, finder.spans([t for t, _ in examples])):
        assert set(base) <= set(spans)
        added = set(spans) - set(base)
        own = own - set(base)
        right, found, both = right + len(own), found + len(added), both + len(own & added)
    assert both > 0.97 * found and both > 0.8 * right


def test_numbers_side_by_side_are_told_apart(finder):
    text = "xx 4111111111111111 5500005555555559 yy +1 (201) 555-0123 10.20.30.40 zz"  # public test numbers
    base, spans = next(finder.spans([text]))
    assert [text[a:b] for _, a, b in base] == ["10.20.30.40"]
    assert [text[a:b] for _, a, b in spans] == ["4111111111111111", "5500005555555559", "+1 (201) 555-0123", "10.20.30.40"]


def test_personal_data_of_odd_rows(spark, finder):
    texts = [None, "", "\U0001f600 a@b.cc", "a@b.cc", "a@b.cc", "x" * 300_000 + "@", "1" * 300_000, "1 " * 100_000, "+1" * 50_000]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, spans string").coalesce(2)
    found = {r["doc_id"]: r for r in pd.personal_data(docs, finder).collect()}
    assert len(found) == len(texts)
    assert [found[i]["n_email"] for i in range(len(texts))] == [0, 0, 1, 1, 1, 0, 0, 0, 0]
    assert found[2]["spans"] == found[2]["base_spans"] == "email:2:8" and found[0]["spans"] == ""
    clean = {r["doc_id"]: r for r in pd.redact(docs, finder).collect()}
    assert clean[2]["text"] == "\U0001f600 [email]" and clean[0]["text"] is None and clean[2]["spans"] == "s"
    assert pd.personal_data(docs.limit(0), finder).count() == 0
