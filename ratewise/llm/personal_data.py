"""Personal data in texts: fixed patterns, and boosted trees over further candidates.

Fixed patterns find e-mail addresses, IP addresses, card and phone numbers.
They miss numbers that stand next to others, and know nothing of accounts and
credentials.  Generators therefore propose overlapping spans, trees judge each
by its format and context, and spans above their kind's threshold are added.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, functions as F

from ratewise.llm.common import Shared, portions
from ratewise.llm.main_text import DEPTH, TREES, BoostedTrees
from ratewise.llm.personal_examples import ExampleMaker, account_remainder, luhn_sum
from ratewise.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Kinds in the order in which spans of one start are listed; the patterns find the first four.
KINDS = ("email", "ip", "card", "phone", "account", "secret")

#: Made texts to fit the trees on and to set the thresholds on, and the share of right spans that a threshold assures.
TRAINING_TEXTS, CALIBRATION_TEXTS, LEAST_PRECISION = 6_000, 3_000, 0.995

# Runs are taken whole, with or without the rest of the pattern behind them, so that long runs are read once.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
IP = re.compile(r"[0-9]++(\.[0-9]++\.[0-9]++\.[0-9]++)?")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9]){13,}+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")

#: Numbers with little between them, of which candidates are made; and what credentials and accounts look like.
NUMBERS = re.compile(r"[0-9]++(?:[\x20().-]{1,2}[0-9]++)*+")
NUMBER = re.compile(r"[0-9]+")
ASSIGNED = re.compile(r"""(?:token|secret|passw(?:or)?d|key|credentials?|auth)[a-z_]{0,12}["']?\s{0,3}[=:]\s{0,3}["']?"""
                      r"""([^\s"'<>,;]{6,})""", re.I)
UNBROKEN = re.compile(r"[A-Za-z0-9_+/=-]{24,}+")
ACCOUNT = re.compile(r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{1,4}){3,8}+(?![A-Za-z0-9])")

CANDIDATE_KINDS = ("phone", "card", "account", "secret")
#: Words before a candidate that speak for a kind, in several languages, or for some other number.
CONTEXT = (re.compile(r"tel|phone|call|mobil|fax|handy", re.I), re.compile(r"card|visa|credit|kredit|carte|tarjeta|master", re.I),
           re.compile(r"iban|account|konto|compte|cuenta", re.I), re.compile(r"token|secret|passw|key|credential|auth", re.I),
           re.compile(r"order|invoice|isbn|commit|version|sha|hash|checksum|serial|ticket", re.I))


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """E-mail and IP addresses, card and phone numbers as ``(kind, start, end)``, leftmost first within a kind."""
    found = []
    if "@" in text:
        found += [("email", *m.span()) for m in EMAIL.finditer(text) if m[1]]
    if DIGIT.search(text):
        found += [("ip", *m.span()) for m in IP.finditer(text)
                  if m[1] and all(len(x := part.lstrip("0")) < 4 and int(x or 0) <= 255 for part in m[0].split("."))]
        for kind, pattern, low, high in (("card", CARD, 14, 19), ("phone", PHONE, 10, 15)):
            for m in pattern.finditer(text):
                digits = "".join(NUMBER.findall(m[0]))
                if low <= len(digits) <= high and (kind == "phone" or luhn_sum(digits) == 0):
                    found.append((kind, *m.span()))
    return in_order(found)


def in_order(spans: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def written(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def candidates(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans that may be personal data; they overlap, and most are none.

    Of neighbouring numbers every run with as many digits as a phone or card
    number is one, so their count follows the length of the text.
    """
    if DIGIT.search(text):
        for run in NUMBERS.finditer(text):
            if run.end() - run.start() < 7:
                continue
            groups = [m.span() for m in NUMBER.finditer(text, *run.span())]
            for k, (start, _) in enumerate(groups):
                before, digits = text[max(0, start - 2):start], 0
                opens = start - (before[-1:] in ("+", "(")) - (before == "+(")
                dialled = opens < start or text[start] == "0" or k == 0
                for a, end in groups[k:k + 8]:
                    digits += end - a
                    if digits > 19:
                        break
                    if dialled and 9 <= digits <= 15:
                        yield "phone", opens, end
                    if digits >= 13:
                        yield "card", start, end
        for m in ACCOUNT.finditer(text):
            for end in {m.end(), *(m.start() + k.start() for k in re.finditer(" ", m[0]) if k.start() > 14)}:
                yield "account", m.start(), end
        for m in UNBROKEN.finditer(text):
            if DIGIT.search(m[0]) and not m[0].isdigit():
                yield "secret", *m.span()
    for m in ASSIGNED.finditer(text):
        yield "secret", *m.span(1)


def features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Format and context of a candidate as numbers."""
    span, before, after = text[start:end], text[max(0, start - 24):start], text[end:end + 6]
    groups = NUMBER.findall(span)
    digits, letters = "".join(groups), sum(map(str.isalpha, span))
    joint = re.match(r"[\x20().-]{1,2}(?=[0-9])", after)
    behind = re.search(r"[0-9][\x20().-]{0,2}$", before)
    compact = span.replace(" ", "")
    sizes = [len(g) for g in groups] or [0]
    return [*(float(kind == k) for k in CANDIDATE_KINDS), len(span), len(digits), letters / len(span), len(groups), sizes[0], sizes[-1],
            max(sizes), len(set(span)) / min(len(span), 40), 12 < len(digits) < 20 and luhn_sum(digits) == 0,
            kind == "account" and compact.isalnum() and compact.isascii() and len(compact) < 35 and account_remainder(compact) == 1,
            span[0] == "+", span[0] == "(" or ") " in span, span.startswith("+1") and len(digits) == 11, span[:2] == "00",
            span.count("-"), span.count("."), span.count(" "), float(digits[:1] or 0), any(map(str.isupper, span)), any(map(str.islower, span)),
            bool(behind), bool(joint), 0 if not joint else 1 + " .-()".index(joint[0][0]), before[-1:].isalnum(), after[:1].isalnum(),
            before[-1:] in ('"', "'"), before[-1:] in ("/", ".", "_", "-", "$", "#"), before.rstrip("\"' ")[-1:] in ("=", ":"),
            *(bool(words.search(before)) for words in CONTEXT)]


class Finder:
    """Fitted trees with the least log odds at which spans of each kind are taken."""

    def __init__(self, trees: BoostedTrees):
        self.trees = trees
        self.least = dict.fromkeys(CANDIDATE_KINDS, np.inf)

    def judged(self, texts: list[str]) -> Iterator[list[tuple[float, str, int, int]]]:
        """The candidates of every text with their log odds."""
        found = [list(dict.fromkeys(candidates(text))) for text in texts]
        rows = [features(text, *c) for text, own in zip(texts, found) for c in own]
        odds = iter(self.trees.log_odds(np.array(rows, np.float32)).tolist() if rows else [])
        for own in found:
            yield [(next(odds), *c) for c in own]

    def calibrate(self, examples: list[tuple[str, set]]) -> None:
        """Set the thresholds so that LEAST_PRECISION of the spans above them are right in these texts."""
        judged = [(odds, kind, (kind, *span) in right) for (_, right), own in
                  zip(examples, self.judged([text for text, _ in examples])) for odds, kind, *span in own]
        for kind in CANDIDATE_KINDS:
            odds, right = (np.array(x) for x in zip(*sorted(((o, r) for o, k, r in judged if k == kind), reverse=True)))
            good = np.flatnonzero(np.cumsum(right) >= LEAST_PRECISION * np.arange(1, len(right) + 1))
            self.least[kind] = float(odds[good[-1]]) if len(good) else np.inf

    def spans(self, texts: list[str]) -> Iterator[tuple[list, list]]:
        """For each text the spans that the patterns find, and all spans.

        Of overlapping candidates the likeliest is taken; those that overlap
        a span of the patterns are not.
        """
        for text, own in zip(texts, self.judged(texts)):
            base = pattern_spans(text)
            taken = list(base)
            for odds, kind, start, end in sorted(own, key=lambda c: (-c[0], c[2], -c[3])):
                if odds >= self.least[kind] and all(end <= a or b <= start for _, a, b in taken):
                    taken.append((kind, start, end))
            yield base, in_order(taken)


def fit_finder(spark: SparkSession, n_texts: int = TRAINING_TEXTS) -> Finder:
    """Fit the trees on made texts and set the thresholds on others."""
    def make(batches):
        for batch in batches:
            rows = [(features(text, *c), float(c in right)) for seed in batch.column(0).to_pylist()
                    for text, right in [ExampleMaker(seed).example()] for c in dict.fromkeys(candidates(text))]
            values, labels = zip(*rows) if rows else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array([list(map(float, v)) for v in values], pa.list_(pa.float64())),
                                              pa.array(labels, pa.float64())], ["features", "label"])

    rows = (spark.range(0, n_texts, 1, 12).mapInArrow(make, "features array<double>, label double")
            .select(array_to_vector("features").alias("features"), "label"))
    finder = Finder(BoostedTrees(GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1, maxMemoryInMB=64,
                                               checkpointInterval=-1).fit(rows)))
    finder.calibrate([ExampleMaker(seed).example() for seed in range(n_texts, n_texts + CALIBRATION_TEXTS)])
    return finder


def personal_data(docs: DataFrame, finder: Finder | None = None) -> DataFrame:
    """Where every text holds personal data.

    One row per row of ``docs``: ``doc_id``; ``n_email``, ``n_ip``,
    ``n_card`` and ``n_phone``, found by the patterns; ``base_spans``, those
    spans; and ``spans``, all of them.  Spans are written ``kind:start:end`` in
    code points, the end exclusive, in order of their start and joined by
    commas.  Null and empty texts have none; repeated rows give repeated
    results, and an empty table no rows.
    """
    shared = Shared(docs.sparkSession, finder or fit_finder(docs.sparkSession))

    def run(batches):
        fitted = shared.value
        for batch in portions(batches, 2_000_000):
            found = list(fitted.spans([text or "" for text in batch.column(1).to_pylist()]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([sum(s[0] == kind for s in base) for base, _ in found], pa.int64()) for kind in KINDS[:4]),
                 *(pa.array([written(x[k]) for x in found], pa.string()) for k in (0, 1))],
                ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_spans", "spans"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(run, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_spans string, spans string"))


def redact(docs: DataFrame, finder: Finder | None = None) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind, as in ``[email]``; other columns stay."""
    shared = Shared(docs.sparkSession, finder or fit_finder(docs.sparkSession))
    place = docs.columns.index("text")

    def run(batches):
        fitted = shared.value
        for batch in portions(batches, 2_000_000):
            texts = batch.column(place).to_pylist()
            clean = []
            for text, (_, spans) in zip(texts, fitted.spans([t or "" for t in texts])):
                parts, at = [], 0
                for kind, start, end in spans:
                    if end > at:
                        parts += [(text or "")[at:max(at, start)], f"[{kind}]"]
                        at = end
                clean.append(text if not parts else "".join(parts) + text[at:])
            columns = list(batch.columns)
            columns[place] = pa.array(clean, batch.schema.field(place).type)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return docs.mapInArrow(run, docs.schema)


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document, with a digest of what the patterns find."""
    found = personal_data(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base_spans", 256).alias("base_sha256"), "spans")
