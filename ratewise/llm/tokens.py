"""Whole-text encoding with a ``tokenizers`` vocabulary, each distinct word encoded once."""

from __future__ import annotations

import json
import os
import sys
import unicodedata
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import cloudpickle
from tokenizers import Tokenizer

from ratewise.llm.common import Words, offsets_of, ragged_positions, tokenizer_file

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: The vocabulary the length and packing operators use unless told otherwise.
VOCABULARY = "word_bpe_49k.json"

#: Bytes of text encoded at once: the more, the fewer words are looked up again.
TEXT_TOGETHER = 16_000_000
#: Words and ids handled at once within that, which bound the memory on top of it.
WORDS_TOGETHER, IDS_TOGETHER = 50_000, 1_000_000

#: How such vocabularies part a text before they merge bytes; white space is dropped.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\t-\r \x85\xA0\p{L}\p{N}]+")
#: In UTF-8, only characters from U+0500 on have a byte from this one on.  Those before are letters, digits or neither
#: in every version of Unicode.
SETTLED = 0xD4


def byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level token stands for: its own if it can be seen, else from 256 on."""
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*seen}))}


def read_vocabulary(path: str | None = None) -> bytes:
    """The definition of a tokenizer, to be sent to the tasks; by default VOCABULARY in TOKENIZER_DIR."""
    return Path(path or tokenizer_file(VOCABULARY)).read_bytes()


class WordEncoder:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    For byte-level vocabularies that lower-case texts, drop white space, mark
    the ends of words and number their tokens in the order of the merges.  A
    text's ids are then its words' ids in a row.  Words of common characters
    are encoded together, as lines of one text in which a space marks each end;
    the vocabulary's own library encodes the others.
    """

    def __init__(self, definition: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.full = Tokenizer.from_str(definition.decode())
        model, values = json.loads(definition)["model"], byte_values()
        end = model["end_of_word_suffix"]
        ranks = {bytes(map(values.__getitem__, t.removesuffix(end))) + b" " * t.endswith(end): i
                 for t, i in model["vocab"].items() if i not in self.full.get_added_tokens_decoder()}
        self.line_end = ranks[b"\n"]
        self.fast = tiktoken.Encoding("words", pat_str=r"[^ \n\x85\xA0]+ |\n", mergeable_ranks=ranks, special_tokens={})

    def _encode_lines(self, lines: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The ids of plain words, each ended by a line feed, and the number of ids of each."""
        text = unicodedata.normalize("NFC", lines.decode()).replace("\u03a3", "\u03c3").lower()
        ids = np.array(self.fast.encode_ordinary(PARTS.sub(r"\g<0> ", text)), np.uint32)
        ends = ids == self.line_end
        return ids[~ends], np.diff(np.flatnonzero(ends), prepend=-1) - 1

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and the number of ids of each word."""
        found, counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for at in range(0, len(words), WORDS_TOGETHER):
            part = words[at:at + WORDS_TOGETHER]
            lines = np.frombuffer(b"\n".join([*part, b""]), np.uint8)
            ends = np.flatnonzero(lines == 10)
            other = np.flatnonzero((lines >= SETTLED) | ((lines == 60) & (np.roll(lines, -1) == 124)))  # "<|" opens a special token
            plain = np.ones(len(part), bool)
            plain[np.searchsorted(ends, other)] = False
            ids, n = self._encode_lines(lines[np.repeat(plain, np.diff(ends, prepend=-1))].tobytes())
            own = [e.ids for e in self.full.encode_batch_fast([w.decode() for w, x in zip(part, plain) if not x],
                                                              add_special_tokens=False)]
            sizes = np.empty(len(part), np.int64)
            sizes[plain], sizes[~plain] = n, [len(x) for x in own]
            flat, of_plain = np.empty(int(sizes.sum()), np.uint32), np.repeat(plain, sizes)
            flat[of_plain], flat[~of_plain] = ids, list(chain.from_iterable(own))
            found.append(flat)
            counts.append(sizes)
        return np.concatenate(found), np.concatenate(counts)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a text column in a row, and the offsets of each text's ids; null is empty."""
        words = Words(column)
        ids, sizes = self.encode_words(words.distinct)
        ends, starts = offsets_of(sizes[words.codes]), offsets_of(sizes)
        flat = np.empty(ends[-1], np.uint32)
        for at in range(0, len(words.codes), IDS_TOGETHER):
            part = words.codes[at:at + IDS_TOGETHER]
            flat[ends[at]:ends[at + len(part)]] = ids[ragged_positions(starts[part], sizes[part])]
        return flat, ends[words.offsets]

    def lengths(self, column: pa.Array) -> np.ndarray:
        """The number of ids of each text."""
        words = Words(column)
        return words.sums(self.encode_words(words.distinct)[1][words.codes])
