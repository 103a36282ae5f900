"""Language identification by known words first, then by ever shorter letter groups."""

from __future__ import annotations

import re
import sys
from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, functions as F

from ratewise.llm.common import Shared, Words, fold, offsets_of, portions, stage, sums_by_run
from ratewise.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Bounds of the fitted model: labelled documents read, words kept and longest letter group.  As many documents and
#: words again are shared out evenly among the languages, so that a common one does not crowd out the others.
TRAINING_DOCS, KNOWN_WORDS, LONGEST_GROUP = 40_000, 100_000, 4

#: Rows of this fold, of FOLDS, are never learned from.
FOLDS, HELD_OUT = 4, 2

UNKNOWN = "und"

#: Bytes of text judged at once, which bounds a task's memory, and the score below which a text has no clear language.
TEXT_TOGETHER, LEAST_SCORE = 4_000_000, 0.5
LETTERS = re.compile(r"[^\W\d_]+")


def letter_words(word: bytes) -> list[str]:
    """The runs of letters in a white-space-delimited word, in lower case."""
    return [w for w in LETTERS.findall(word.decode("utf-8", "replace").lower()) if not w.isnumeric() or w.isalpha()]


def has_letters(texts: pa.Array) -> np.ndarray:
    """Which texts hold a letter; null ones do not."""
    words = Words(texts)
    lettered = np.fromiter((bool(letter_words(w)) for w in words.distinct), bool, len(words.distinct))
    return words.sums(lettered[words.codes]) > 0


def letter_groups(word: str, size: int) -> list[str]:
    """The runs of ``size`` letters in a word with a space at either end, each marked with the size."""
    padded = f" {word} "
    return [f"{size}{padded[i:i + size]}" for i in range(len(padded) - size + 1)]


class LanguageModel:
    """Log frequencies of words and of letter groups, by language.

    ``words`` and ``groups`` have rows of ``entry``, ``lang`` and ``n``, its count in the language.
    """

    def __init__(self, words: pa.Table, groups: pa.Table):
        self.languages = sorted(set(words["lang"].unique().to_pylist()))
        self.place: dict[str, int] = {}
        tables = []
        sizes = pc.utf8_slice_codeunits(groups["entry"], 0, 1)
        for counts in (words, *(groups.filter(pc.equal(sizes, str(k))) for k in range(LONGEST_GROUP, 0, -1))):
            coded = counts["entry"].combine_chunks().dictionary_encode()
            table = np.zeros((len(coded.dictionary), len(self.languages)))
            columns = pc.index_in(counts["lang"], pa.array(self.languages, pa.string())).to_numpy()
            table[coded.indices.to_numpy(), columns] = counts["n"].to_numpy()
            self.place.update(zip(coded.dictionary.to_pylist(), range(len(self.place), len(self.place) + len(table))))
            table += 0.5
            tables.append(np.log(table / table.sum(axis=0)))
        self.scores = np.concatenate(tables)

    def entries(self, word: str) -> list[int]:
        """Rows of ``scores`` that speak for a word: its own, or those of its longest known letter groups."""
        known = self.place.get(word)
        if known is not None:
            return [known]
        for size in range(LONGEST_GROUP, 0, -1):
            found = [x for x in map(self.place.get, letter_groups(word, size)) if x is not None]
            if found:
                return found
        return []

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and probability of every text; ``und`` and 0 where it is null or holds no letter."""
        words = Words(texts)
        runs = [letter_words(w) for w in words.distinct]
        different = {w: i for i, w in enumerate(dict.fromkeys(chain.from_iterable(runs)))}
        entries = [self.entries(w) for w in different]
        sizes = np.fromiter(map(len, entries), np.int64, len(entries))
        rows = np.fromiter(chain.from_iterable(entries), np.int64, int(sizes.sum()))
        by_run = sums_by_run(self.scores[rows], offsets_of(sizes)) / np.maximum(sizes, 1)[:, None]
        in_word = np.fromiter(map(len, runs), np.int64, len(runs))
        flat = np.fromiter(map(different.__getitem__, chain.from_iterable(runs)), np.int64, int(in_word.sum()))
        by_word = sums_by_run(by_run[flat], offsets_of(in_word))
        totals = words.sums(by_word[words.codes])
        lettered = words.sums(in_word[words.codes]) > 0
        best = totals.argmax(axis=1)
        odds = np.exp(totals - totals.max(axis=1, keepdims=True))
        share = odds.max(axis=1) / odds.sum(axis=1)
        return ([self.languages[k] if some else UNKNOWN for k, some in zip(best, lettered)],
                np.where(lettered, share, 0.0))


def border(sizes: Counter, most: float) -> tuple[int, int]:
    """Where to cut ``sizes``, the number of entries by count, so that about ``most`` of the most frequent are left.

    Entries above the first number stay, and of those equal to it minus the second in a million.
    """
    for n in sorted(sizes, reverse=True):
        if sizes[n] > most:
            return n, -int(1_000_000 * most / sizes[n])
        most -= sizes[n]
    return 0, 0


def most_frequent(counts: DataFrame, most: int) -> pa.Table:
    """The rows of ``counts`` (``entry``, ``lang``, ``n``) for the most frequent entries.

    Those are about ``most`` of all languages together, and of each language
    its even share of ``most``.
    """
    by_lang: dict[str, Counter] = {}
    for lang, n, size in counts.groupBy("lang", "n").count().collect():
        by_lang.setdefault(lang, Counter())[n] = size
    overall = border(sum(by_lang.values(), Counter()), most)
    borders = [(lang, *min(overall, border(sizes, most / len(by_lang)))) for lang, sizes in by_lang.items()]
    cuts = F.broadcast(counts.sparkSession.createDataFrame(borders, "lang string, least long, part long"))
    at_border = (F.col("n") == F.col("least")) & (F.pmod(F.xxhash64("entry"), F.lit(1_000_000)) < -F.col("part"))
    kept = counts.join(cuts, "lang").where((F.col("n") > F.col("least")) | at_border).select("entry").distinct()
    return counts.join(kept, "entry", "left_semi").select("entry", "lang", "n").toArrow()


def fit_language_model(docs: DataFrame, training_docs: int = TRAINING_DOCS,
                       known_words: int = KNOWN_WORDS) -> LanguageModel | None:
    """Learn from labelled documents outside the held-out fold; None when there are none.

    Reads about ``training_docs`` of them, chosen by a hash of their id, and
    more of the languages that have less than an even share of those.  Letter
    groups are counted over all words read, then about ``known_words`` of the
    most frequent words and ``LONGEST_GROUP`` times as many groups are kept, and
    more of the languages that have less than an even share.  Repeated rows
    count as often as they occur.
    """
    spark, docs = docs.sparkSession, docs.select("doc_id", "lang", "text")
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & (fold("doc_id", FOLDS) != HELD_OUT))
    sizes = dict(labelled.groupBy("lang").count().collect())
    if not sizes:
        return None
    parts = [(lang, int(1_000_000 * min(1.0, training_docs / min(sum(sizes.values()), n * len(sizes)))))
             for lang, n in sizes.items()]
    sample = (labelled.join(F.broadcast(spark.createDataFrame(parts, "lang string, part long")), "lang")
              .where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.col("part")).select("lang", "text"))

    def count(batches):
        for batch in portions(batches):
            words = Words(batch.column(1))
            languages = batch.column(0).dictionary_encode()
            n_words = len(words.distinct) or 1
            keys, n = np.unique(np.repeat(languages.indices.to_numpy(zero_copy_only=False), words.counts)
                                .astype(np.int64) * n_words + words.codes, return_counts=True)
            names = languages.dictionary.to_pylist()
            found = [(w, names[k // n_words], c) for k, c in zip(keys.tolist(), n.tolist())
                     for w in letter_words(words.distinct[k % n_words])]
            columns = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in
                                              zip(columns, (pa.string(), pa.string(), pa.int64()))],
                                             ["entry", "lang", "n"])

    def split(batches):
        for batch in batches:
            found = Counter()
            for word, lang, n in zip(*(column.to_pylist() for column in batch.columns)):
                for size in range(1, LONGEST_GROUP + 1):
                    for group in letter_groups(word, size):
                        found[group, lang] += n
            groups, languages = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(groups, pa.string()), pa.array(languages, pa.string()),
                                              pa.array(found.values(), pa.int64())], ["entry", "lang", "n"])

    def totals(found: DataFrame) -> DataFrame:
        return found.groupBy("entry", "lang").agg(F.sum("n").alias("n"))

    schema = "entry string, lang string, n long"
    words = stage(spark, totals(sample.mapInArrow(count, schema)), "word-counts")
    groups = stage(spark, totals(words.mapInArrow(split, schema)), "letter-group-counts")
    known = most_frequent(words, known_words)
    return LanguageModel(known, most_frequent(groups, LONGEST_GROUP * known_words)) if len(known) else None


def identify_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every row, from its text alone.

    ``und`` with score 0 where the text is null or has no letter, or there is no
    model.  Repeated rows give repeated results, an empty table gives no rows.
    """
    if model is None:
        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(UNKNOWN).alias("lang_pred"),
                           F.lit(0.0).alias("score"))
    shared = Shared(docs.sparkSession, model)

    def run(batches):
        fitted = shared.value
        for batch in portions(batches, TEXT_TOGETHER):
            names, scores = fitted.predict(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores)],
                                             ["doc_id", "lang_pred", "score"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(run, "doc_id long, lang_pred string, score double"))


def settle_languages(docs: DataFrame, model: LanguageModel | None, least_score: float = LEAST_SCORE) -> DataFrame:
    """``docs`` without the rows that have no clear language; a null ``lang`` becomes the predicted one.

    Null and letterless texts go, and those whose likeliest language scores
    less than ``least_score``.  Labels that are there stay as they are, as do
    all other columns.  Without a model only null and letterless texts go.
    """
    shared = Shared(docs.sparkSession, model)
    text, lang = docs.columns.index("text"), docs.columns.index("lang")

    def run(batches):
        fitted = shared.value
        for batch in portions(batches, TEXT_TOGETHER):
            if not fitted:
                yield batch.filter(pa.array(has_letters(batch.column(text)), pa.bool_()))
                continue
            names, scores = fitted.predict(batch.column(text))
            columns = list(batch.columns)
            columns[lang] = pc.coalesce(columns[lang], pa.array(names, columns[lang].type))
            clear = (np.array(names, object) != UNKNOWN) & (scores >= least_score)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names).filter(pa.array(clear.astype(bool)))

    return docs.mapInArrow(run, docs.schema)


def identify_language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, and whether it was held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    found = identify_language(docs, fit_language_model(docs))
    return found.select("doc_id", F.coalesce(fold("doc_id", FOLDS) == HELD_OUT, F.lit(False)).alias("held_out"), "lang_pred", "score")
