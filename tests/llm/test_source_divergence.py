"""Source divergence against a plain count of every term."""

import random
import re
from collections import Counter, defaultdict

import pytest

from ratewise.llm import source_divergence as sd

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_divergence(rows, least_docs, top_terms):
    """The expected rows, from whole texts in memory."""
    in_docs, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = TERM.findall((text or "").encode().lower().decode())
        in_docs[lang].update(set(terms))
        counts[lang, source].update(terms)
        counts[lang, None].update(terms)
        groups[lang].add(source)
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in in_docs[lang].items() if n >= least_docs]

        def shares(source):
            own = counts[lang, source]
            total = sum(own[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (own[t] + 5) // total for t in kept}

        found = {s: shares(s) for s in [*sources, None]}
        for s in sources:
            pairs = [(-sum(abs(found[s][t] - found[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(found[None][t] - found[s][t], t.encode()) for t in kept
                     if counts[lang, s][t] and found[s][t] > found[None][t]]
            for part, items, most in (("pair", pairs, len(pairs)), ("term", terms, top_terms)):
                out |= {(lang, s, part, item.decode(), -value, k)
                        for k, (value, item) in enumerate(sorted(items)[:most], 1)}
    return out


def rows():
    """Made-up texts of a few words in odd spellings, one source much larger than the others."""
    maker = random.Random(3)
    words = ["one", "One,", "(one)", "two-two", "TWO", "drei", "dréi!", "DRÉI", "7up", "x\x1fy", "中文", "*", "\U0001f600", "r"]
    out = [(None, None, None), ("aa", "s1", ""), ("zz", "only", "one"), ("aa", "empty", None), ("aa", "s1", "one one one")]
    for k in range(240):
        source = "s1" if k % 3 else maker.choice(["s2", "s3", None])
        mine = words[:10] if source == "s1" else words
        out.append((maker.choice(["aa", "aa", "bb", None]), source,
                    maker.choice([" ", "\n", "\t "]).join(maker.choices(mine, k=maker.randint(0, 12)))))
    return out + out[-5:]


@pytest.mark.parametrize("sent, text_together, together", [(10**6, 10**7, 10**6), (0, 300, 10)])
def test_divergence_equals_the_plain_count(spark, monkeypatch, sent, text_together, together):
    monkeypatch.setattr(sd, "MOST_SENT", sent)
    monkeypatch.setattr(sd, "TEXT_TOGETHER", text_together)
    monkeypatch.setattr(sd, "COUNTS_TOGETHER", together)
    monkeypatch.setattr(sd, "SHARES_TOGETHER", together)
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows()],
                                 "lang string, source string, text string, rank int, term string").coalesce(2)
    found = sd.source_divergence(docs, 20, 4).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain_divergence(rows(), 20, 4)


def test_divergence_of_an_empty_table(spark):
    assert sd.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_shares_of_huge_counts_are_exact(spark):
    n, total = 123_456_789_012_345_678, 987_654_321_098_765_432
    found = spark.range(1).select(sd.share(*(sd.F.lit(x) for x in (n, total, 7)))).first()[0]
    assert found == 1 + 10**9 * (n + 5) // (total + 35)
