"""Token alignment against a plain version that compares every pair of tokens."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import sentencepiece
from tokenizers import Tokenizer

from ratewise.llm import token_alignment
from ratewise.llm.token_alignment import align_tokenizers, byte_values


def plain_alignment(texts):
    """The expected columns of every text, token by token."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    values = byte_values()

    def placed(tokens):
        out, at = [], 0
        for i, raw in tokens:
            out.append((i, at, at + len(raw)))
            at += len(raw)
        return out, b"".join(raw for _, raw in tokens)

    rows, counts = [], Counter()
    for text in texts:
        links, groups, n = [], "", (0, 0, 0)
        if text:
            left, left_raw = placed([(i, bytes(values[c] for c in a.id_to_token(i)))
                                     for i in a.encode(" " + text, add_special_tokens=False).ids])
            right, right_raw = placed([(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
                                        else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)])
            if left_raw == right_raw == (" " + text).encode():
                links = [(i, j) for i, s, e in left for j, t, f in right if s < f and t < e]
                cuts = sorted({e for _, _, e in left} & {e for _, _, e in right})
                spans = list(zip([0, *cuts], cuts))
                parts = ["|".join(",".join(str(i) for i, s, e in side if x <= s and e <= y) for side in (left, right))
                         for x, y in spans]
                groups, n = hashlib.sha256(";".join(parts).encode()).hexdigest(), (len(left), len(right), len(spans))
        counts.update(set(links))
        rows.append((n, links, groups))
    most = defaultdict(int)
    for (i, _), n in counts.items():
        most[i] = max(most[i], n)
    return [(*n, len(links), sum(counts[x] == most[x[0]] for x in links), sum(counts[x] for x in links), groups)
            for n, links, groups in rows]


def odd_texts():
    maker = random.Random(5)
    letters = "ab eEéİß中　   \n\t'sdt.,19\U0001f600  "
    return [None, "", " ", "  ", "\n", "a  b \n c ", "x<s> <|endoftext|> </s>", "▁x y", "a▁b", "   word",
            "tokenization of unbelievable words isn't", "don't  'stop", "longword" * 400, "\x00 \x01a",
            "same text", "same text",
            *("".join(maker.choices(letters, k=maker.randint(1, 60))) for _ in range(400))]


def test_alignment_equals_the_plain_version(spark, monkeypatch):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, row long").coalesce(2)
    expected = plain_alignment(texts)
    for sent in (token_alignment.SENT_PAIRS, 20):  # with nearly all counts sent, and nearly all joined
        monkeypatch.setattr(token_alignment, "SENT_PAIRS", sent)
        found = {r[0]: tuple(r[1:]) for r in align_tokenizers(docs).collect()}
        assert [found[i] for i in range(len(texts))] == expected


def test_alignment_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokenizers(docs).count() == 0
