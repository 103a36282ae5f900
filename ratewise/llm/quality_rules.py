"""Line-first cleaning: drop failing lines, then the documents that lost too much."""

from __future__ import annotations

import re
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, functions as F

from ratewise.llm.common import Words, offsets_of, portions, sums_by_run
from ratewise.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SYMBOLS = r"[#*$%&|<>]"
SEPARATORS = frozenset([b"|", b">", b">>", b"<", b"/", b"-", b"\xc2\xbb", b"\xe2\x80\xa2", b"\xc2\xb7", b"\xe2\x80\xba"])
END_MARKS = (b".", b"!", b"?", b":", b";", b'"', b")", b"\xe2\x80\xa6", b"\xc2\xbb", b"\xe2\x80\x9d", b"\xe3\x80\x82")
#: The wording of site notices in English, German, French and Spanish.  Their subjects alone, such as cookies or
#: JavaScript, are no notice.
NOTICES = (r"(we|(this |our )?(web)?sites?) uses? cookies|use of cookies|accept (all )?cookies|"
           r"cookie (policy|settings|preferences|consent|notice)|(enable|activate|turn on) (cookies|javascript)|"
           r"javascript (is|must be|has been|needs to be) (required|disabled|enabled|turned o(n|ff))|"
           r"(verwenden|nutzt|akzeptieren) cookies|utilis(e|ons) des cookies|(utiliza(mos)?|usa(mos)?|aceptar) cookies|"
           r"privacy policy|terms of (use|service)|all rights reserved|datenschutzerkl.rung|alle rechte vorbehalten|"
           r"politique de confidentialit.|tous droits r.serv.s|pol.tica de privacidad|todos los derechos reservados|"
           r"sign (in|up) (to|for)|subscribe (to|now)|lorem ipsum")

#: A line fails when more than this share of its words are of the kind the rule looks for.
MARKED_WORDS, SEPARATING_WORDS, SHOUTED_WORDS, STUTTERED_WORDS, NOTICE_WORDS = 0.3, 0.1, 0.5, 0.5, 0.1
#: An unfinished line with fewer words than this is taken for a menu entry.
MENU_WORDS = 5
#: A document goes when less than this share of its words is left.
LEAST_LEFT = 0.5

#: Words in a window that counts as repeated when the text holds it again.
WINDOW = 8
LEAST_WORDS, MOST_REPEATED_PERCENT = 20, 30

SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, n_lines long, n_failed_lines long, n_words_left long, clean_text string")


def repeated_words(words: Words, size: int = WINDOW) -> np.ndarray:
    """For each text, its words inside windows of ``size`` words that it holds twice or more."""
    n = len(words.codes)
    if n < size:
        return np.zeros(len(words), np.int64)
    owner = words.owners()
    starts = np.flatnonzero(owner[:n - size + 1] == owner[size - 1:])
    mixed = (words.codes.astype(np.uint64) + 1) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    keys = owner[starts].astype(np.uint64)
    for k in range(size):
        keys = keys * np.uint64(0xBF58476D1CE4E5B9) + mixed[starts + k]
    order = np.argsort(keys)
    same = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
    first, second = starts[order[same]], starts[order[same + 1]]
    alike = owner[first] == owner[second]
    for k in range(size):
        alike &= words.codes[first + k] == words.codes[second + k]
    change = np.zeros(n + 1, np.int64)
    found = np.unique(np.concatenate([first[alike], second[alike]]))
    change[found] += 1
    change[found + size] -= 1
    return words.sums(np.cumsum(change[:-1]) > 0)


def notice_words(lines: pa.Array) -> np.ndarray:
    """How many words of each line belong to site notices."""
    found = np.zeros(len(lines), np.int64)
    some = pc.match_substring_regex(lines, NOTICES, ignore_case=True).to_numpy(zero_copy_only=False)
    found[some] = [sum(len(m[0].split()) for m in re.finditer(NOTICES, line, re.I | re.A))
                   for line in lines.filter(pa.array(some)).to_pylist()]
    return found


def failed_lines(lines: pa.Array, words: Words) -> np.ndarray:
    """Which lines break the punctuation, navigation or boilerplate rules; blank lines never do."""
    distinct = words.distinct
    marks = np.array([len(re.findall(SYMBOLS.encode(), w)) > 1 for w in distinct], bool)
    separators = np.array([w in SEPARATORS for w in distinct], bool)
    shouted = np.array([w.isupper() and len(w) > 1 for w in distinct], bool)
    finished = np.array([w.endswith(END_MARKS) for w in distinct], bool)
    count, codes = words.counts, words.codes
    some = count > 0
    last = np.zeros(len(count), bool)
    last[some] = finished[codes[words.offsets[1:][some] - 1]]
    punctuation = words.sums(marks[codes]) > MARKED_WORDS * count
    navigation = (words.sums(separators[codes]) > SEPARATING_WORDS * count) | (~last & (count < MENU_WORDS))
    shouting = (words.sums(shouted[codes]) > SHOUTED_WORDS * count) & (count >= MENU_WORDS)
    again = np.zeros(len(codes), bool)
    again[1:] = (codes[1:] == codes[:-1]) & (np.diff(words.owners()) == 0)
    stutter = (words.sums(again) > STUTTERED_WORDS * count) & (count >= MENU_WORDS)
    notice = notice_words(lines) > NOTICE_WORDS * count
    return some & (punctuation | navigation | shouting | stutter | notice)


def judge(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """Measures, verdict and clean text of a batch of documents."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    split = pc.split_pattern(texts, "\n")
    lines = split.flatten()
    line_ends = offsets_of(pc.list_value_length(split).to_numpy(zero_copy_only=False))
    in_lines = Words(lines)
    failed = failed_lines(lines, in_lines)

    words = in_lines.regrouped(line_ends)
    distinct = pa.array(words.distinct, pa.large_binary()).cast(pa.large_string())
    letters = pc.utf8_length(distinct).to_numpy(zero_copy_only=False).astype(np.int64)
    symbols = pc.count_substring_regex(distinct, SYMBOLS).to_numpy(zero_copy_only=False).astype(np.int64)
    n_words, repeated = words.counts, repeated_words(words)

    worded = np.flatnonzero(in_lines.counts)
    owner = np.repeat(np.arange(len(texts)), np.diff(line_ends))[worded]
    codes = lines.dictionary_encode().indices.to_numpy(zero_copy_only=False)[worded]
    different = np.unique(owner * (len(lines) + 1) + codes) // (len(lines) + 1)
    duplicates = np.bincount(owner, minlength=len(texts)) - np.bincount(different, minlength=len(texts))

    left = sums_by_run(np.where(failed, 0, in_lines.counts), line_ends)
    base_failed = (n_words < LEAST_WORDS) | (100 * repeated > MOST_REPEATED_PERCENT * n_words)
    n_failed = sums_by_run(failed, line_ends)
    clean = texts
    if failed.any():
        held = ~failed
        at = pa.array(offsets_of(held)[line_ends].astype(np.int32))
        clean = pc.binary_join(pa.ListArray.from_arrays(at, lines.filter(pa.array(held))),
                               pa.scalar("\n", pa.large_string()))
    return pa.RecordBatch.from_arrays(
        [doc_ids, *map(pa.array, (n_words, words.sums(letters[words.codes]), words.sums(symbols[words.codes]),
                                  duplicates, repeated, base_failed,
                                  ~base_failed & (left >= LEAST_LEFT * n_words), np.diff(line_ends), n_failed, left)),
         clean.cast(pa.string())],
        [field.split()[0] for field in SCHEMA.split(", ")])


def quality_rules(docs: DataFrame) -> DataFrame:
    """Judge every document by its lines.

    A line fails when it is mostly marks, separators, capitals or words said
    again at once, is a short unfinished menu entry, or holds site notices that
    make up over a tenth of its words.  A document is ``kept`` when at least
    half of its words stand in lines that pass; documents of fewer than 20
    words, or with over 30 % of their words in repeated 8-word windows, never
    are.  ``clean_text`` is the text without the failed lines.

    One row per row of ``docs``, repeated ones included.  A null text counts
    as an empty one, which is not kept.
    """
    def run(batches):
        for batch in portions(batches):
            yield judge(batch.column(0), batch.column(1))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, SCHEMA)


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that ``quality_rules`` keeps, with their clean text; other columns stay.

    ``n_chars``, if there is such a column, is the length of the clean text.
    """
    places = {name: docs.columns.index(name) for name in ("doc_id", "text", "n_chars") if name in docs.columns}

    def run(batches):
        for batch in portions(batches):
            found = judge(batch.column(places["doc_id"]), batch.column(places["text"]))
            columns = list(batch.columns)
            columns[places["text"]] = found["clean_text"].cast(batch.schema.field("text").type)
            if "n_chars" in places:
                columns[places["n_chars"]] = pc.utf8_length(found["clean_text"]).cast(batch.schema.field("n_chars").type)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names).filter(found["kept"])

    return docs.mapInArrow(run, docs.schema)


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_rules(read_table(spark, data_dir, "documents")).drop("clean_text")
