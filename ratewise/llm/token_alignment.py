"""Alignment of two tokenizers' tokens over the same text, and how often their ids meet.

Byte-level BPE tokens (A) and SentencePiece tokens (B) are laid over the bytes
of a text.  Offsets where tokens of both end cut them into groups, and tokens
whose bytes overlap are linked.  No token of either kind reaches from a
character into the spaces behind it, so a text is aligned by its distinct
chunks, each a word with the white space before it.
"""

from __future__ import annotations

import hashlib
import json
import os
import sys
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from ratewise.llm.common import Shared, Words, offsets_of, portions, ragged_positions, stage, sums_by_run, tokenizer_file
from ratewise.llm.piece_codec import SPACE, read_model
from ratewise.llm.tokens import byte_values
from ratewise.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: The byte-level vocabulary used unless told otherwise.
VOCABULARY = "byte_bpe_50k.json"

#: Pairs of ids whose counts are sent to the tasks, the most frequent ones; the counts of all others are joined.
SENT_PAIRS = 500_000

#: Bytes of text aligned at once: the more, the fewer chunks are looked up again.
TEXT_TOGETHER = 5_000_000
#: Chunks encoded at once, which bounds the memory of the libraries' results.
CHUNKS_TOGETHER = 10_000

#: How byte-level vocabularies part a text before they merge bytes.
PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters before this one are letters, digits or neither in every version of Unicode.
SETTLED = "\u0500"

#: White space outside ASCII, in UTF-8.
WIDE_SPACES = [c.encode() for c in map(chr, range(128, 0x3001)) if c.isspace()]


def chunks(column: pa.Array) -> Words:
    """Texts with a space put first, cut in front of every run of spaces that follows something else."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    first = pc.if_else(pc.equal(column, ""), pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string()))
    texts = pc.binary_join_element_wise(first, column, pa.scalar("", pa.large_string()))
    _, bounds, raw = texts.buffers()
    ends = np.frombuffer(bounds, np.int64)[:len(texts) + 1]
    data = np.frombuffer(raw, np.uint8)[:ends[-1]] if ends[-1] else np.zeros(0, np.uint8)
    cut = np.flatnonzero((data[1:] == 32) & (data[:-1] > 32)) + 1
    last = data[cut - 1] | data[cut - 2].astype(np.int64) << 8 | data[cut - 3].astype(np.int64) << 16
    for size in (2, 3):
        wide = [int.from_bytes(s, "big") for s in WIDE_SPACES if len(s) == size]
        cut, last = (x[~np.isin(last & (1 << 8 * size) - 1, wide)] for x in (cut, last))
    opens = np.zeros(len(data), bool)
    opens[cut] = opens[ends[:-1][np.diff(ends) > 0]] = True
    starts = np.flatnonzero(opens)
    parts = pa.Array.from_buffers(pa.large_binary(), len(starts),
                                  [None, pa.py_buffer(np.append(starts, ends[-1]).astype(np.int64)), raw])
    return Words.listed(pa.LargeListArray.from_arrays(pa.array(np.searchsorted(starts, ends)), parts))


class TokenBytes:
    """The bytes of every token of a vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.starts = offsets_of(self.sizes)[:-1]
        self.flat = np.frombuffer(b"".join(tokens), np.uint8)

    def spelled(self, ids: np.ndarray) -> np.ndarray:
        return self.flat[ragged_positions(self.starts[ids], self.sizes[ids])]


class Aligned:
    """The aligned chunks of a batch: tokens, groups and linked pairs of ids, each with its counts by chunk.

    ``pairs`` holds ``a * n_b + b`` for every link, chunk after chunk.
    """

    def __init__(self, whole: np.ndarray, n_a, n_b, n_groups, n_links, pairs: np.ndarray, groups: list[bytes]):
        self.whole, self.n_a, self.n_b, self.n_groups, self.n_links = whole, n_a, n_b, n_groups, n_links
        self.pairs, self.groups = pairs, groups


class ByteEncoder:
    """Encodes chunks with a byte-level vocabulary whose ids follow the order of its merges.

    Chunks of common characters are encoded as one text, which is faster, as
    chunks part there anyway.  The vocabulary's own library encodes the others.
    """

    def __init__(self, definition: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.full = Tokenizer.from_str(definition.decode())
        self.full.encode_special_tokens = True
        values = byte_values()
        ranks = {bytes(map(values.__getitem__, t)): i for t, i in json.loads(definition)["model"]["vocab"].items()}
        self.fast = tiktoken.Encoding("bytes", pat_str=PARTS, mergeable_ranks=ranks, special_tokens={})
        tokens = [b""] * self.full.get_vocab_size()
        for token, i in ranks.items():
            tokens[i] = token
        self.bytes = TokenBytes(tokens)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all chunks in a row, and their number by chunk."""
        plain = np.fromiter((max(t) < SETTLED and not t[-1].isspace() for t in texts), bool, len(texts))
        ids = np.array(self.fast.encode_ordinary("".join([t for t, x in zip(texts, plain) if x])), np.int64)
        ends = np.cumsum([len(t.encode()) for t, x in zip(texts, plain) if x])
        own = [e.ids for e in self.full.encode_batch_fast([t for t, x in zip(texts, plain) if not x],
                                                          add_special_tokens=False)]
        n = np.zeros(len(texts), np.int64)
        n[plain] = np.diff(np.searchsorted(np.cumsum(self.bytes.sizes[ids]), ends, "right"), prepend=0)
        n[~plain] = [len(x) for x in own]
        flat, by_fast = np.empty(int(n.sum()), np.int64), np.repeat(plain, n)
        flat[by_fast] = ids
        flat[~by_fast] = list(chain.from_iterable(own))
        return flat, n


class Aligner:
    """Encodes chunks with both tokenizers and aligns them."""

    def __init__(self, vocabulary: bytes, model: bytes):
        self.a = ByteEncoder(vocabulary)
        self.a_bytes = self.a.bytes
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.n_b = self.b.get_piece_size()
        self.b_bytes = TokenBytes([bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i)
                                   else self.b.id_to_piece(i).replace(SPACE, " ").encode() for i in range(self.n_b)])
        self.numbers = [b"%d" % i for i in range(max(len(self.a_bytes.sizes), self.n_b))]

    def _encoded(self, parts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
        """The ids of all chunks in a row and their number by chunk, of A and of B."""
        alone = [self.b.piece_to_id(SPACE)]
        found: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(4)]
        for at in range(0, len(parts), CHUNKS_TOGETHER):
            texts = [p.decode() for p in parts[at:at + CHUNKS_TOGETHER]]
            spaced = self.b.encode([t[1:] for t in texts], num_threads=1)  # the library puts the space back
            own = [x if t != " " else alone for t, x in zip(texts, spaced)]
            n = np.fromiter(map(len, own), np.int64, len(own))
            for to, x in zip(found, (*self.a.encode(texts), np.fromiter(chain.from_iterable(own), np.int64, n.sum()), n)):
                to.append(x)
        a, n_a, b, n_b = map(np.concatenate, found)
        return [(a, n_a), (b, n_b)]

    def align(self, parts: list[bytes]) -> Aligned:
        """Align chunks that each start with a space.

        Chunks whose tokens of either kind do not spell them have no tokens
        and are not ``whole``.
        """
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        data, ends = np.frombuffer(b"".join(parts), np.uint8), offsets_of(sizes)
        encoded = []
        whole = np.ones(len(parts), bool)
        for (flat, n), table in zip(self._encoded(parts), (self.a_bytes, self.b_bytes)):
            lengths = sums_by_run(table.sizes[flat], offsets_of(n))
            full = lengths == sizes
            own = ragged_positions(ends[:-1][full], sizes[full])
            differs = np.zeros(len(data), bool)
            differs[own] = data[own] != table.spelled(flat[np.repeat(full, n)])
            whole &= full & (sums_by_run(differs, ends) == 0)
            encoded.append((flat, n))
        (a, n_a), (b, n_b) = ((flat[np.repeat(whole, n)], np.where(whole, n, 0)) for flat, n in encoded)
        a_ends, b_ends = np.cumsum(self.a_bytes.sizes[a]), np.cumsum(self.b_bytes.sizes[b])
        a_starts, b_starts = a_ends - self.a_bytes.sizes[a], b_ends - self.b_bytes.sizes[b]

        # Tokens of both in order of their start; a group ends where the next start is at or past all ends so far.
        starts = np.concatenate([a_starts, b_starts])
        order = np.lexsort([starts])
        reach = np.maximum.accumulate(np.concatenate([a_ends, b_ends])[order])
        opens = np.concatenate([[True], starts[order][1:] >= reach[:-1]])[:len(order)]
        group = np.empty(len(order), np.int64)
        group[order] = np.cumsum(opens) - 1
        is_b = np.arange(len(order)) >= len(a)
        chunk = np.concatenate([np.repeat(np.arange(len(parts)), n) for n in (n_a, n_b)])
        n_groups = np.bincount(chunk[order][opens], minlength=len(parts))

        # Tokens that overlap are neighbours, so each token of A has a run of tokens of B.
        first = np.searchsorted(b_ends, a_starts, "right")
        linked = np.searchsorted(b_starts, a_ends, "left") - first
        pairs = np.repeat(a, linked) * self.n_b + b[ragged_positions(first, linked)]

        order = np.lexsort([starts, is_b, group])
        new = np.diff(group[order], prepend=-1) > 0
        marks = np.where(new, 0, np.where(np.diff(is_b[order].astype(np.int8), prepend=0) > 0, 1, 2)).tolist()
        written = [b""] * (2 * len(order))
        written[::2] = map([b";", b"|", b","].__getitem__, marks)
        written[1::2] = map(self.numbers.__getitem__, np.concatenate([a, b])[order].tolist())
        tokens = (2 * offsets_of(n_a + n_b)).tolist()
        groups = [b"".join(written[i + 1:j]) for i, j in zip(tokens, tokens[1:])]
        return Aligned(whole, n_a, n_b, n_groups, sums_by_run(linked, offsets_of(n_a)), pairs, groups)


def aligned_documents(docs: DataFrame, vocabulary: str | None = None, model: str | None = None) -> DataFrame:
    """Token, group and link counts of every text, its groups' digest, and its different pairs of linked ids.

    ``pairs`` lists each pair once in ascending order, ``times`` how often the text holds it.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((Path(vocabulary or tokenizer_file(VOCABULARY)).read_bytes(), read_model(model)))

    def run(batches):
        aligner = Aligner(*shared.value)
        for batch in portions(batches, TEXT_TOGETHER):
            words = chunks(batch.column(1))
            found = aligner.align(words.distinct)
            whole = words.sums(~found.whole[words.codes]) == 0
            spelled = np.empty(len(words.distinct), object)
            spelled[:] = found.groups
            digests = [hashlib.sha256(b";".join(spelled[words.codes[i:j]].tolist())).hexdigest() if some else ""
                       for i, j, some in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist(),
                                             (whole & (words.counts > 0)).tolist())]
            # A text's different chunks with their counts, then the pairs in them, added up by text and pair.
            held = np.repeat(whole, words.counts)
            keys, n = np.unique(words.owners()[held] * len(words.distinct) + words.codes[held], return_counts=True)
            text, code = np.divmod(keys, max(1, len(words.distinct)))
            different, place = np.unique(found.pairs, return_inverse=True)
            links = found.n_links[code]
            at = ragged_positions(offsets_of(found.n_links)[code], links)
            keys, inverse = np.unique(np.repeat(text, links) * len(different) + place[at], return_inverse=True)
            times = np.bincount(inverse, np.repeat(n, links), len(keys)).astype(np.int64)
            text, place = np.divmod(keys, max(1, len(different)))
            runs = pa.array(np.searchsorted(text, np.arange(len(batch) + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(np.where(whole, words.sums(x[words.codes]), 0)) for x in
                                    (found.n_a, found.n_b, found.n_groups, found.n_links)),
                 pa.array(digests, pa.string()), pa.ListArray.from_arrays(runs, pa.array(different[place])),
                 pa.ListArray.from_arrays(runs, pa.array(times))],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                             "pairs array<long>, times array<long>"))


def pair_counts(aligned: DataFrame, n_b: int) -> DataFrame:
    """``pair``, ``n`` (texts that hold it) and ``best``: whether no other pair of its A id is in more texts."""
    counts = stage(aligned.sparkSession, aligned.select(F.explode("pairs").alias("pair")).groupBy("pair")
                   .agg(F.count("*").alias("n")), "pair-counts").withColumn("a", F.expr(f"pair div {n_b}"))
    return (counts.join(counts.groupBy("a").agg(F.max("n").alias("most")), "a")
            .select("pair", "n", (F.col("n") == F.col("most")).alias("best")))


def align_tokenizers(docs: DataFrame, vocabulary: str | None = None, model: str | None = None) -> DataFrame:
    """Align the tokens of two tokenizers over every text, and weigh the links by how common they are.

    One row per row of ``docs``: ``doc_id``, ``n_a`` and ``n_b`` (tokens),
    ``n_groups``, ``n_links`` (pairs of overlapping tokens), ``n_best`` (links
    whose ids meet in as many texts as any other pair of the same A id),
    ``count_sum`` (over the links, the texts that hold their pair of ids), and
    ``groups_sha256``, a digest of ``a1,a2|b1;a3|b2,b3``: the ids of each group
    in order.  The text of both tokenizers is the document's with a space put
    first; the strings of special tokens are plain text.

    Null and empty texts, and those that a tokenizer cannot spell byte for
    byte, have no tokens: all counts are 0 and the digest is empty.  Repeated
    rows count as often as they occur; an empty table gives no rows.
    """
    spark = docs.sparkSession
    n_b = sentencepiece.SentencePieceProcessor(model_proto=read_model(model)).get_piece_size()
    aligned = stage(spark, aligned_documents(docs, vocabulary, model).withColumn("row", F.monotonically_increasing_id()),
                    "aligned-documents")
    counts = stage(spark, pair_counts(aligned, n_b), "pair-counts")
    sent = counts.orderBy(F.desc("n"), "pair").limit(SENT_PAIRS).toArrow().sort_by("pair")
    shared = Shared(spark, tuple(sent[c].to_numpy() for c in ("pair", "n", "best")))

    def run(batches):
        pairs, n, best = shared.value
        for batch in batches:
            held, times = batch.column(1), batch.column(2).flatten().to_numpy()
            own, offsets = held.flatten().to_numpy(), offsets_of(held.value_lengths().to_numpy(zero_copy_only=False))
            at = np.minimum(np.searchsorted(pairs, own), max(0, len(pairs) - 1))
            known = pairs[at] == own if len(pairs) else np.zeros(len(own), bool)
            rest = pa.array(offsets_of(~known)[offsets].astype(np.int32))
            sums = [sums_by_run(np.where(known, times * x[at], 0) if len(pairs) else times[:0], offsets) for x in (n, best)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, sums), pa.ListArray.from_arrays(rest, pa.array(own[~known])),
                 pa.ListArray.from_arrays(rest, pa.array(times[~known]))],
                ["row", "count_sent", "best_sent", "pairs", "times"])

    weighed = stage(spark, aligned.select("row", "pairs", "times").mapInArrow(
        run, "row long, count_sent long, best_sent long, pairs array<long>, times array<long>"), "weighed-links")
    rare = (weighed.select("row", F.inline(F.arrays_zip("pairs", "times")).alias("pair", "times")).join(counts, "pair")
            .groupBy("row").agg(F.sum(F.col("n") * F.col("times")).alias("count_rare"),
                                F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("best_rare")))
    return (aligned.drop("pairs", "times").join(weighed.drop("pairs", "times"), "row").join(rare, "row", "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links",
                    (F.col("best_sent") + F.coalesce("best_rare", F.lit(0))).alias("n_best"),
                    (F.col("count_sent") + F.coalesce("count_rare", F.lit(0))).alias("count_sum"), "groups_sha256"))


def align_tokenizers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment of a byte-level and a SentencePiece tokenizer over every document."""
    return align_tokenizers(read_table(spark, data_dir, "documents"))
