"""The alignment of two tokenizers against one that encodes every text whole and compares all pairs of tokens."""

import collections
import hashlib
import os
import random

import pytest

from sensorlake.llm.alignment import align_tokenizers, default_tokenizers

# Made-up texts with white space, marks and characters on which tokenizers differ.
ODD_TEXTS = [
    None, "", " ", "\n", "a", "  two  blanks  ", "x;\r\ny();\r\n\r\n  z", "tab\tand\ttab \t ", "a▁b", "▁", "don't we'll  it's",
    "<s> </s> <|endoftext|> <unk> <0x41>", "naïve Ünïcode ß 中文 字 🙂🙂 é", "   x　 y ", "a\x1cb \x1c c\x00",
    "1234 5,678.90", "line\n\n\n  next\n", "x" * 3000, "aaa " * 500, "﻿bom ​zero​width",
]


def whole_text_reference(texts):
    """Encodes whole texts with the tokenizers' own libraries and tries every pair of tokens in reach."""
    import sentencepiece
    from tokenizers import Tokenizer

    path_a, path_b = default_tokenizers()
    a, b = Tokenizer.from_file(path_a), sentencepiece.SentencePieceProcessor(model_file=path_b)
    a.encode_special_tokens = True
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(c): c for c in visible} | {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in visible)}

    def tokens(text):
        ids_a = a.encode(" " + text, add_special_tokens=False).ids
        ids_b = b.encode(text)
        bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [
            bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
            for i in ids_b
        ]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            return [], []
        spans = []
        for ids, parts in ((ids_a, bytes_a), (ids_b, bytes_b)):
            at, found = 0, []
            for i, part in zip(ids, parts):
                found.append((at, at + len(part), i))
                at += len(part)
            spans.append(found)
        return spans

    found, links = [], []
    for text in texts:
        spans_a, spans_b = tokens(text or "")
        links.append([(x, y) for s, e, x in spans_a for t, f, y in spans_b if s < f and t < e])
        cuts = sorted({e for _, e, _ in spans_a} & {e for _, e, _ in spans_b})
        groups = [
            ",".join(str(i) for _, e, i in spans_a if low < e <= high) + "|" + ",".join(str(i) for _, e, i in spans_b if low < e <= high)
            for low, high in zip([0, *cuts], cuts)
        ]
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        found.append((len(spans_a), len(spans_b), len(groups), len(links[-1]), digest))
    counts = collections.Counter(pair for some in links for pair in some)
    highest = collections.defaultdict(int)
    for (_, y), n in counts.items():
        highest[y] = max(highest[y], n)
    return [
        (*row[:4], sum(counts[p] == highest[p[1]] for p in some), sum(counts[p] for p in some), row[4])
        for row, some in zip(found, links)
    ]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    pool = list("aeéßxX09 .,;'\n\r\t 中🙂▁") + ["the", " the", "ing", "'s", "  ", "\r\n", "();"]
    weights = [1] * (len(pool) - 8) + [0.02] + [1] * 7
    random_texts = ["".join(draw.choices(pool, weights, k=draw.randint(1, 60))) for _ in range(250)]
    return ODD_TEXTS + random_texts + random_texts[:20]


@pytest.mark.parametrize("held_pairs", [1_000_000, 40, 0])
def test_equals_whole_text_reference(spark, texts, held_pairs):
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(texts)], "doc_id long, text string, n_a string, place int")
    found = align_tokenizers(docs, *default_tokenizers(), held_pairs=held_pairs)
    names = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    got = {row["row"]["doc_id"]: tuple(row[name] for name in names) for row in found.collect()}
    expected = whole_text_reference(texts)
    assert [i for i in range(len(texts)) if got[i] != expected[i]] == []


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id string, text string")
    assert align_tokenizers(docs, *default_tokenizers()).collect() == []


def test_default_tokenizers_exist():
    assert all(map(os.path.exists, default_tokenizers()))
