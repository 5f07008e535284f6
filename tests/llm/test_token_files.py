import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from econpulse.llm import arrays, pfor
from econpulse.llm.reports import EOS_TOKEN_ID, TOKENIZER_FILENAME, token_export
from econpulse.llm.token_files import read_tokens, resolve_tokenizer_path, write_tokens
from econpulse.llm.tokenization import Encoder
from tests.comparison import collect_sorted_rows
from tests.llm.made_up import DOCS_SCHEMA, EDGE_CASE_DOCS, sort_rows, prose, stored_rows

TEXT_FRAGMENTS = [
    "a",
    "It",
    "'s",
    "'",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    ".",
    "!?",
    "7",
    "é",
    " ",
    " ",
]
TEXT_FRAGMENTS += ["\u0085", "\x1c", "中", "\U0001f600", "<|endoftext|>"]
UINT32_STRATEGY = st.integers(0, 3) | st.integers(0, 60_000) | st.integers(0, 2**32 - 1)


@pytest.fixture(scope="module", params=[TOKENIZER_FILENAME, "word_bpe_49k.json"])
def encoder(request) -> Encoder:
    with open(resolve_tokenizer_path(request.param), encoding="utf-8") as file:
        return Encoder(file.read())


def encode_reference_ids(texts: list[str | None]) -> list[bytes]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILENAME))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        np.array([*encoding.ids, EOS_TOKEN_ID], "<u4").tobytes()
        for encoding in encodings
    ]


@given(
    st.lists(
        st.tuples(st.lists(UINT32_STRATEGY, min_size=1), st.integers(1, 40)), min_size=1
    ),
    st.integers(1, 100),
)
def test_pfor_round_trip(sequences, percentile):
    sequences = [values * repeats for values, repeats in sequences]
    values = np.concatenate(sequences).astype(np.uint32)
    data, sizes = pfor.encode(
        values, np.array([len(sequence) for sequence in sequences]), percentile
    )
    assert sizes.sum() == len(data)
    assert (
        pfor.decode(data, arrays.counts_to_offsets(sizes)[:-1])[0].tolist()
        == values.tolist()
    )


def test_pfor_block_matches_documented_byte_layout():
    values = np.array(
        [1000, 1001, 1002, 1003, 1000, 1001, 1002, 1003, 1000, 2026], np.uint32
    )
    data, _ = pfor.encode(values, np.array([10]), 90)
    header = [232, 3, 0, 0, 10, 2, 1, 2]
    bit_planes = [0xAA, 0b00, 0xCC, 0b10]
    exception = [9, 0, 1]
    assert data.tolist() == header + bit_planes + exception


def test_pfor_block_decodes_independently_from_its_offset():
    values = np.random.default_rng(0).zipf(1.5, 1000).astype(np.uint32)
    data, sizes = pfor.encode(values, np.array([1000]), 90)
    start, end = arrays.counts_to_offsets(sizes)[3:5]
    assert (
        pfor.decode(data[start:end], np.array([0]))[0].tolist()
        == values[384:512].tolist()
    )
    assert len(data) < 1.5 * len(values)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1, max_size=4
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    token_ids, lengths = encoder.encode(
        arrays.Texts([text.encode() for text in texts]), EOS_TOKEN_ID
    )
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert lengths.tolist() == [len(sequence) + 1 for sequence in expected]
    assert token_ids.tolist() == [
        token for sequence in expected for token in (*sequence, EOS_TOKEN_ID)
    ]


@pytest.mark.parametrize("slots", [1, 7, 1000])
def test_cache_collisions_do_not_change_token_ids(encoder, slots):
    small_cache_encoder = Encoder(encoder.tokenizer.to_str(), slots)
    initial_cache_bytes = small_cache_encoder.cache.nbytes
    similar_words = [
        " " + "a" * length + suffix
        for length in range(20, 27)
        for suffix in ("", "b", "\0")
    ]
    multi_token_words = ["中" * length for length in range(1, 9)]
    for text in [
        *similar_words,
        *multi_token_words,
        *(prose(80, seed) for seed in range(10)),
    ] * 2:
        token_ids, _ = small_cache_encoder.encode(
            arrays.Texts([text.encode()]), EOS_TOKEN_ID
        )
        assert (
            token_ids[:-1].tolist()
            == encoder.tokenizer.encode(text, add_special_tokens=False).ids
        )
    assert small_cache_encoder.cache.nbytes == initial_cache_bytes


def test_invalid_utf8_is_encoded_as_replacement_characters(encoder):
    # Deliberately malformed UTF-8: a truncated sequence and an invalid byte.
    invalid_utf8 = b"cut \xe4\xb8 short \xff and on"
    expected = encoder.tokenizer.encode(
        invalid_utf8.decode(errors="replace"), add_special_tokens=False
    )
    assert encoder.encode(arrays.Texts([invalid_utf8]), EOS_TOKEN_ID)[0].tolist() == [
        *expected.ids,
        EOS_TOKEN_ID,
    ]


@pytest.mark.parametrize("encoder", [TOKENIZER_FILENAME], indirect=True)
def test_cache_hits_skip_the_tokenizer(encoder):
    fresh_encoder = Encoder(encoder.tokenizer.to_str())
    texts = arrays.Texts([b"Said once, twice."])
    token_ids, _ = fresh_encoder.encode(texts, EOS_TOKEN_ID)
    fresh_encoder.tokenizer = None
    assert fresh_encoder.encode(texts, EOS_TOKEN_ID)[0].tolist() == token_ids.tolist()


def test_edge_cases_round_trip_in_doc_id_order_with_contiguous_offsets(
    spark, frame, tmp_path, like_large_tables
):
    docs_df = frame(
        f"{DOCS_SCHEMA}, shard string, offset string", EDGE_CASE_DOCS
    ).repartition(3)
    write_tokens(
        docs_df, str(tmp_path), resolve_tokenizer_path(TOKENIZER_FILENAME), EOS_TOKEN_ID
    )
    actual = collect_sorted_rows(
        read_tokens(spark, str(tmp_path)), "start", "doc_id", "n_tokens", "token_ids"
    )
    offsets, doc_ids, lengths, encoded_docs = zip(*actual)
    expected = sort_rows(
        zip(
            [row[0] for row in EDGE_CASE_DOCS],
            encode_reference_ids([row[1] for row in EDGE_CASE_DOCS]),
        )
    )
    assert list(doc_ids) == [doc_id for doc_id, _ in expected]
    assert sort_rows(zip(doc_ids, encoded_docs)) == expected
    assert [4 * length for length in lengths] == [
        len(token_bytes) for token_bytes in encoded_docs
    ]
    assert list(offsets) == list(accumulate(lengths[:-1], initial=0))


def test_empty_corpus_is_readable_and_not_overwritten(spark, frame, tmp_path):
    write_tokens(
        frame(DOCS_SCHEMA),
        str(tmp_path),
        resolve_tokenizer_path(TOKENIZER_FILENAME),
        EOS_TOKEN_ID,
    )
    assert read_tokens(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(
            frame(DOCS_SCHEMA),
            str(tmp_path),
            resolve_tokenizer_path(TOKENIZER_FILENAME),
            EOS_TOKEN_ID,
        )


def test_report_matches_reference_encoding(spark, sample_folder, like_large_tables):
    doc_ids, texts = zip(
        *sorted(stored_rows(sample_folder, "documents", "doc_id", "text"))
    )
    encoded_docs = encode_reference_ids(texts)
    lengths = [len(token_bytes) // 4 for token_bytes in encoded_docs]
    expected = zip(
        doc_ids, accumulate(lengths, initial=0), lengths, map(zlib.crc32, encoded_docs)
    )
    assert collect_sorted_rows(token_export(spark, sample_folder)) == list(expected)
