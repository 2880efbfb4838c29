from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import split_words
from tremorline.llm.arrays import pack, unpack
from tremorline.llm.words import WordSpans, iter_text_blocks

FUZZ_SETTINGS = settings(deadline=None, database=None, derandomize=True)


@FUZZ_SETTINGS
@given(
    st.lists(
        st.none()
        | st.text("aA\x00é😀 \t\r\x1c\xa0")
        | st.text("ab", min_size=7, max_size=18)
    )
)
def test_hashes_are_equal_iff_case_folded_words_are_equal(texts):
    words = WordSpans.of(pa.array(texts, pa.string()), fold_case=True)
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    expected = [word.encode().lower() for text in texts for word in split_words(text)]
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


@FUZZ_SETTINGS
@given(st.lists(st.integers(-(2**63), 2**63 - 1)))
def test_pack_unpack_round_trip(values):
    assert unpack(pack(np.array(values, np.int64))).tolist() == values


def test_text_blocks_do_not_split_rows():
    texts = ["a" * 50, None, "b" * 5, "", "c" * 5, "d" * 5]
    blocks = [
        block["text"].to_pylist()
        for block in iter_text_blocks([pa.record_batch({"text": texts})], 10)
    ]
    assert len(blocks) == 3 and sum(blocks, []) == texts
