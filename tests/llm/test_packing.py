"""Word-wise token ids against the tokenizer on whole texts, and padding of short texts."""

import random

import numpy as np
import pytest

from sensorlake.llm.packing import SEQUENCE, WordEncoder, default_tokenizer, pack_pieces
from sensorlake.llm.common import store


def test_word_ids_equal_the_tokenizer_on_whole_texts():
    from tokenizers import Tokenizer

    # Made-up texts of letters whose case or spelling depends on neighbours, marks, control strings and white space.
    draw = random.Random(1)
    pool = list("abcXYZéÉßŒſŉĿÿ012²½ª'’.,;!<>|&%$-_\\\t\r\xa0\xad̀İıΣς字\0") + ["'s", "'LL", "<|endoftext|>", "<|EndOfText|>", "\n", " ", "the"]
    texts = [None, "", *("".join(draw.choices(pool, k=draw.randint(1, 40))) for _ in range(4000)), "x" * 100_000]
    tokenizer = Tokenizer.from_file(default_tokenizer())
    expected = [np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes() for text in texts]
    assert list(WordEncoder(default_tokenizer()).encode(texts)) == expected


@pytest.mark.parametrize("lengths", [[1] * 20_000, [17] * 5_000 + [1, 2, 3], [1, 5, 40, 300, 700, 4096, 4096] * 300])
def test_short_pieces_leave_little_padding(spark, lengths):
    rows = [(i, 0, length) for i, length in enumerate(lengths)]
    packed = pack_pieces(store(spark.createDataFrame(rows, "doc_id long, start long, length long"), "pieces")).toPandas()
    assert len(packed) == len(lengths) and packed.doc_id.is_unique
    used = packed.groupby("sequence_id").length.sum()
    assert used.max() <= SEQUENCE
    # Up to 2% padding, apart from one sequence that is left over.
    assert len(used) <= np.ceil(1.02 * used.sum() / SEQUENCE) + 1
    for _, pieces in packed.sort_values("offset").groupby("sequence_id"):
        assert pieces.offset.tolist() == [0, *pieces.length.cumsum()[:-1]]
