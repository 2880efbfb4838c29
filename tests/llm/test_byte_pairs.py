from __future__ import annotations

import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    digest,
    documents,
    with_duplicate_and_null_id_rows,
)
from tremorline.llm import queries
from tremorline.llm.byte_pairs import SPLIT_PATTERN, Tokenizer, Vocabulary, read_ranks
from tremorline.llm.transducer import MergeTransducer
from tremorline.llm.utf8 import IncrementalUtf8Decoder

FUZZ_SETTINGS = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)
SINGLE_BYTES = [bytes([value]) for value in range(256)]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], queries.RANK_FILE))


@pytest.fixture(scope="module")
def vocabulary(ranks):
    return Vocabulary(ranks)


@pytest.fixture(scope="module")
def expected_ids(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def encode_all(vocabulary: Vocabulary, texts: list[str]) -> list[list[int]]:
    ids, offsets = vocabulary.encode(texts)
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


@FUZZ_SETTINGS
@given(
    st.lists(
        st.text(st.characters(exclude_categories=["Cs"]))
        | st.text(" \n\x1c\x85'stl1é!"),
        min_size=1,
    )
)
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, expected_ids, texts):
    encoded = encode_all(vocabulary, texts)
    assert encoded == list(map(expected_ids, texts))
    assert list(map(vocabulary.decode, encoded)) == texts


@pytest.mark.parametrize("character_class", [r"\p{L}+", r"\p{N}+", r"\s+"])
def test_character_classes_match_tiktoken_for_all_code_points(character_class):
    ranks = {token: rank for rank, token in enumerate(SINGLE_BYTES)}
    reference = tiktoken.Encoding(
        "test", pat_str=character_class, mergeable_ranks=ranks, special_tokens={}
    )
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    assert np.array_equal(
        Vocabulary(ranks, character_class).encode([text])[0],
        reference.encode_ordinary(text),
    )


def test_recent_unicode_letters_and_numbers_are_split_as_symbols(
    vocabulary, expected_ids
):
    texts = ["a\u0558's 1\U00011de0't", " \U000323b0'll 中\U000323b0文"]
    assert encode_all(vocabulary, texts) == list(map(expected_ids, texts))


@FUZZ_SETTINGS
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.lists(st.text("ab", max_size=30), min_size=1),
)
def test_arbitrary_ranks_match_tiktoken_with_ties_and_unreachable_tokens(tokens, texts):
    ranks = {
        token: rank
        for rank, token in enumerate(
            SINGLE_BYTES + [token.encode() for token in tokens]
        )
    }
    reference = tiktoken.Encoding(
        "test", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    assert encode_all(Vocabulary(ranks, ".+"), texts) == list(
        map(reference.encode_ordinary, texts)
    )


def test_transducer_encodes_long_runs_with_bounded_states_and_cache_eviction(
    ranks, expected_ids
):
    transducer = MergeTransducer(ranks, max_transitions=5)
    for text in ("a" * 20_000, "=" * 20_000, "ha" * 10_000):
        ids, _ = transducer.encode(
            np.frombuffer(text.encode(), np.uint8), np.array([0, len(text)])
        )
        assert ids.tolist() == expected_ids(text)
        assert len(transducer._states) < 200


@FUZZ_SETTINGS
@given(
    st.lists(
        st.lists(
            st.sampled_from(b"a\x80\x9f\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xff"),
            max_size=5,
        ).map(bytes)
    )
)
def test_incremental_decoding_is_independent_of_chunk_boundaries(chunks):
    decoder = IncrementalUtf8Decoder()
    assert "".join(map(decoder.feed, chunks)) + decoder.close() == b"".join(
        chunks
    ).decode(errors="replace")


def test_decode_stream_emits_multibyte_character_on_its_last_token(ranks, vocabulary):
    chunks = [[ranks[bytes([value])]] for value in "😀!".encode()]
    assert list(vocabulary.decode_stream(chunks)) == ["", "", "", "😀", "!", ""]


def test_edge_case_rows_round_trip(spark, ranks):
    tokenizer = Tokenizer(spark, ranks)
    docs = with_duplicate_and_null_id_rows(
        documents(spark, [*EDGE_CASE_TEXTS, "<|endoftext|>"]), 3
    )
    decoded_df = tokenizer.decode(tokenizer.encode(docs))
    assert decoded_df.collect() == [
        (row.doc_id, row.text or "") for row in docs.collect()
    ]
    assert tokenizer.encode(docs.limit(0)).isEmpty()
    invalid_df = spark.createDataFrame(
        [(1, None), (2, [None, -5, 10**6, ranks[b"a"]])], "doc_id long, ids array<int>"
    )
    assert tokenizer.decode(invalid_df).collect() == [(1, ""), (2, "���a")]


def test_sample_matches_tiktoken(spark, data_dir, sample, expected_ids):
    actual = collect_by_id(queries.token_round_trip(spark, data_dir))
    for doc_id, row in sample.items():
        ids = expected_ids(row["text"])
        assert actual[doc_id] == (
            doc_id,
            len(ids),
            digest(",".join(map(str, ids))),
            digest(row["text"]),
        )
