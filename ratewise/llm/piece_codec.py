"""SentencePiece BPE encoding and decoding by vectorised merge rounds."""

from __future__ import annotations

import hashlib
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, functions as F

from ratewise.llm.common import Words, offsets_of, portions, ragged_positions, tokenizer_file
from ratewise.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: The model used unless told otherwise.
MODEL = "piece_bpe_32k.model"

SPACE = "\u2581"
NEVER = np.iinfo(np.int32).max


def read_model(path: str | None = None) -> bytes:
    """A SentencePiece model, to be sent to the tasks; by default MODEL in TOKENIZER_DIR."""
    return Path(path or tokenizer_file(MODEL)).read_bytes()


class PieceCodec:
    """Encodes and decodes as the library does with a BPE model with byte fallback.

    For models that keep white space as it is, put one space before a text,
    and hold no piece with a space after another character.  So no merge
    crosses from a word to the space behind it, and texts can be encoded by
    their distinct words, each with the spaces before it.
    """

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        pieces = [library.id_to_piece(i) for i in range(size)]
        normal = [i for i in range(size) if not (library.is_control(i) or library.is_byte(i) or library.is_unknown(i))]
        self.end_id = library.eos_id()
        self.ids = {pieces[i]: i for i in normal}
        self.bytes = np.array([library.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int64)
        self.surface = [b""] * size
        for i in normal:
            self.surface[i] = pieces[i].replace(SPACE, " ").encode()
        for b, i in enumerate(self.bytes.tolist()):
            self.surface[i] = bytes([b])
        # Best score first; pieces of equal score share a rank, and then the leftmost pair goes first.
        scores = np.array([library.get_score(i) for i in range(size)])
        rank = np.unique(-scores, return_inverse=True)[1]
        keys, merged = [], []
        for i in normal:
            piece = pieces[i]
            for cut in range(1, len(piece)):
                left, right = self.ids.get(piece[:cut]), self.ids.get(piece[cut:])
                if left is not None and right is not None:
                    keys.append(left * size + right)
                    merged.append(i)
        order = np.argsort(keys)
        self.size, self.keys, self.merged = size, np.array(keys, np.int64)[order], np.array(merged, np.int64)[order]
        self.rank = rank.astype(np.int32)

    def pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of merging each pair of symbols, NEVER if it makes no piece, and the piece it makes."""
        keys = np.where((left < 0) | (right < 0), -1, left * self.size + right)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        merged = self.merged[at]
        return np.where(self.keys[at] == keys, self.rank[merged], np.int32(NEVER)), merged

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply merges until none is left; returns symbols, their words and their sources.

        ``symbols`` are ids of single characters (negative: in no piece) of
        all words in a row, ``word`` the word of each.  In each round every
        word merges its pairs of least rank from the left, as far as merging
        one by one would: it stops behind a merge that makes a pair as good
        or better.  Only pairs next to a merge are looked up again.  Merged
        symbols leave gaps, which are closed, and words without a pair set
        aside, once they take up a good part of the arrays.
        """
        source = np.arange(len(symbols))
        done: list[tuple[np.ndarray, ...]] = []
        while len(symbols):
            n = len(symbols)
            starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            sizes = np.diff(np.append(starts, n))
            # Neighbours by place; place n stands for the outside of a word and merges with nothing.
            symbols = np.append(symbols, -1)
            behind, before = np.arange(1, n + 2), np.arange(-1, n)
            behind[starts[1:] - 1] = behind[n - 1:] = before[starts] = n
            held = np.ones(n, bool)
            rank, merged = self.pairs(symbols[:n], symbols[behind[:n]])
            rank = np.append(rank, np.int32(NEVER))
            merged = np.append(merged, 0)
            gaps = 0
            while True:
                least = np.minimum.reduceat(rank[:n], starts)
                going = least != NEVER
                if sizes[going].sum() - gaps <= 0.7 * n:
                    break
                low = np.flatnonzero(rank[:n] == np.repeat(np.where(going, least, np.int32(-1)), sizes))
                # Of pairs that overlap in a run, every other one counts, from the left.
                runs = np.concatenate([[True], behind[low[:-1]] != low[1:]])
                run_start = np.maximum.accumulate(np.where(runs, np.arange(len(low)), 0))
                low = low[(np.arange(len(low)) - run_start) % 2 == 0]
                made, right = merged[low], behind[low]
                beside = np.concatenate([[False], behind[right[:-1]] == low[1:]])
                left = np.where(beside, np.roll(made, 1), symbols[before[low]])
                bound = rank[low]
                stops = (self.pairs(left, made)[0] <= bound) | (self.pairs(made, symbols[behind[right]])[0] <= bound)
                fresh = np.concatenate([[True], word[low[1:]] != word[low[:-1]]])
                stopped = np.concatenate([[0], np.cumsum(stops)[:-1]])
                first = np.maximum.accumulate(np.where(fresh, np.arange(len(low)), 0))
                allowed = stopped == stopped[first]
                low, right = low[allowed], right[allowed]
                symbols[low], held[right], rank[right] = made[allowed], False, NEVER
                after = behind[right]
                behind[low], before[after] = after, low
                gaps += len(low)
                changed = np.concatenate([low, before[low]])
                rank[changed], merged[changed] = self.pairs(symbols[changed], symbols[behind[changed]])
            going = np.repeat(going, sizes)
            ended, kept = held & ~going, held & going
            done.append((symbols[:n][ended], word[ended], source[ended]))
            symbols, word, source = symbols[:n][kept], word[kept], source[kept]
        if not done:
            return symbols, word, source
        symbols, word, source = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(source)
        return symbols[order], word[order], source[order]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and the number of ids of each."""
        text = "".join(words)
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        different, codes = np.unique(points, return_inverse=True)
        characters = [chr(c) for c in different.tolist()]
        symbols = np.array([self.ids.get(c, -1 - k) for k, c in enumerate(characters)], np.int64)[codes]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbols, word, _ = self.merge(symbols, np.repeat(np.arange(len(words)), sizes))
        # Characters in no piece become their UTF-8 bytes.
        raw = [c.encode("utf-8", "replace") for c in characters]
        table = self.bytes[np.frombuffer(b"".join(raw), np.uint8)]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        lost = symbols < 0
        char = np.where(lost, -1 - symbols, 0)
        spread = np.where(lost, lengths[char] if len(raw) else 0, 1)
        ids = np.repeat(symbols, spread)
        ids[np.repeat(lost, spread)] = table[ragged_positions(offsets_of(lengths)[char[lost]], lengths[char[lost]])]
        return ids, np.bincount(np.repeat(word, spread), minlength=len(words))

    def split(self, column: pa.Array) -> Words:
        """Texts with spaces marked and one put first, cut in front of every run of spaces."""
        column = pc.fill_null(column.cast(pa.large_string()), "")
        first = pc.if_else(pc.equal(column, ""), pa.scalar("", pa.large_string()), pa.scalar(SPACE, pa.large_string()))
        cut = pc.binary_join_element_wise(first, pc.replace_substring(column, " ", f" {SPACE}"),
                                          pa.scalar("", pa.large_string()))
        for _ in range(2):  # the first pass closes every other gap of a run, the second the rest
            cut = pc.replace_substring(cut, f"{SPACE} {SPACE}", SPACE * 2)
        return Words.separated(cut, " ")

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each with the end id, and the offsets of each text; null is empty."""
        words = self.split(column)
        ids, sizes = self.encode_words([w.decode("utf-8", "replace") for w in words.distinct])
        lengths = sizes[words.codes]
        ends = offsets_of(lengths)[words.offsets]
        flat = ids[ragged_positions(offsets_of(sizes)[words.codes], lengths)]
        return np.insert(flat, ends[1:], self.end_id), ends + np.arange(len(ends))

    def decode(self, ids: list[int]) -> str:
        """The text of ids; the space put first by encoding is taken off, control ids have no text."""
        raw = b"".join([self.surface[i] for i in ids])
        return (raw[1:] if raw.startswith(b" ") else raw).decode("utf-8", "replace")


def encode_documents(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids``, the ids of the whole text and an end id; a null text has the end id alone."""
    shared = docs.sparkSession.sparkContext.broadcast(read_model(model))

    def run(batches):
        codec = PieceCodec(shared.value)
        for batch in portions(batches, 4_000_000):
            ids, ends = codec.encode(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)),
                                                           pa.array(ids.astype(np.int32)))], ["doc_id", "ids"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(run, "doc_id long, ids array<int>"))


def encoding_digests(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Encode every whole text, decode its ids again, and give the size and digests of both.

    ``ids_sha256`` is over the decimal ids joined by one space,
    ``decoded_sha256`` over the decoded text in UTF-8.  One row per row of
    ``docs``, repeated ones included; a null or empty text has the end id
    alone, and an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_model(model))

    def run(batches):
        codec = PieceCodec(shared.value)
        numbers = [b"%d" % i for i in range(codec.size)]
        for batch in portions(batches, 4_000_000):
            ids, ends = codec.encode(batch.column(1))
            id_sums, text_sums = [], []
            for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
                own = ids[a:b].tolist()
                id_sums.append(hashlib.sha256(b" ".join([numbers[i] for i in own])).hexdigest())
                text_sums.append(hashlib.sha256(codec.decode(own).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(ends)), pa.array(id_sums, pa.string()),
                                              pa.array(text_sums, pa.string())],
                                             ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"))


def encoding_digests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's subword ids and of the text decoded from them."""
    return encoding_digests(read_table(spark, data_dir, "documents"))
