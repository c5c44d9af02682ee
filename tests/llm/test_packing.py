import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sheetmill.llm import queries
from sheetmill.llm.bin_slack import find_best_fill, plan_windows
from sheetmill.llm.packing import pack_documents, place_pieces
from sheetmill.llm.tokenizing import IdEncoder, get_tokenizer_path
from tests.llm.building import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    read_column_by_id,
    documents,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module", params=[queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def encoders(request):
    encoder = IdEncoder(get_tokenizer_path(request.param))
    assert encoder.by_word == (request.param == queries.PACKING_TOKENIZER)
    return encoder, Tokenizer.from_file(get_tokenizer_path(request.param))


def reference_token_ids(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def unpack(ids):
    return np.frombuffer(ids, "<u4").tolist()


@settings(deadline=None, database=None)
@given(st.lists(st.text() | st.text("aAΣ's1.\u0301 \n\x0b\x1c\u00a0")))
def test_per_word_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    encoded = encoder.encode(pa.array([*texts, *EDGE_CASE_TEXTS], pa.string()))
    assert list(map(unpack, encoded)) == reference_token_ids(
        tokenizer, [*texts, *EDGE_CASE_TEXTS]
    )


def test_encodes_latin_letters_and_punctuation(encoders):
    encoder, tokenizer = encoders
    texts = [
        f"{c} a{c}, {c}B. {c}{c}? word{c} word{c}." for c in map(chr, range(0x180))
    ]
    assert list(map(unpack, encoder.encode(pa.array(texts)))) == reference_token_ids(
        tokenizer, texts
    )


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 6), max_size=5),
    st.integers(0, 80),
)
def test_fill_is_optimal_and_plan_uses_every_piece(counts, capacity):
    choices = product(
        *(range(0, length * count + 1, length) for length, count in counts.items())
    )
    fill = find_best_fill(sorted(counts), counts, capacity)
    assert sum(fill.elements()) == max(
        total for total in map(sum, choices) if total <= capacity
    )
    assert fill <= Counter(counts)

    used = Counter()
    for pieces, num_windows in plan_windows(counts, 40):
        assert num_windows > 0 and sum(Counter(pieces).elements()) <= 40
        used.update({length: count * num_windows for length, count in pieces.items()})
    assert used == Counter(counts)


def test_plan_beats_first_fit_and_does_not_grow_with_counts():
    counts = {5: 1, 4: 2, 3: 1, 2: 2}
    assert list(plan_windows(counts, 10)) == [
        ({5: 1, 3: 1, 2: 1}, 1),
        ({4: 2, 2: 1}, 1),
    ]
    plan = list(
        plan_windows({length: count * 10**12 for length, count in counts.items()}, 10)
    )
    assert (
        len(plan) <= len(counts)
        and sum(pattern.windows for pattern in plan) == 2 * 10**12
    )


def test_query_packs_every_token_once_with_little_padding(spark, path, data_dir):
    texts = read_column_by_id(data_dir, "documents", "text")
    tokens_by_doc = dict(
        zip(texts, reference_token_ids(Tokenizer.from_file(path), texts.values()))
    )
    pieces = queries.packed_pieces(spark, data_dir).collect()
    doc_offsets = Counter()
    seq_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        tokens = np.array([*tokens_by_doc[piece["doc_id"]], 2], "<u4")
        assert (piece["start"], piece["doc_tokens"]) == (
            doc_offsets[piece["doc_id"]],
            len(tokens),
        )
        doc_offsets[piece["doc_id"]] += piece["length"]
        assert piece["ids_crc32"] == zlib.crc32(
            tokens[piece["start"] : doc_offsets[piece["doc_id"]]]
        )
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == seq_lengths[piece["sequence_id"]]
        seq_lengths[piece["sequence_id"]] += piece["length"]
    assert doc_offsets == {
        doc_id: len(tokens) + 1 for doc_id, tokens in tokens_by_doc.items()
    }
    assert max(seq_lengths.values()) == 4096 and sorted(seq_lengths) == list(
        range(len(seq_lengths))
    )
    assert len(seq_lengths) <= -(-seq_lengths.total() // 4096) + 1


def test_packed_sequences_round_trip_edge_cases(spark, path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, LONG_TEXT, *["same length"] * 300]),
        (3, EDGE_CASE_TEXTS[3]),
        (None, "no id"),
    ]
    ids, texts = zip(*rows)
    docs_df = with_conflicting_columns(documents(spark, texts, ids))
    pieces_by_doc = defaultdict(list)
    for sequence in pack_documents(
        docs_df, path, end_id=2, window=100, pad_id=7
    ).collect():
        tokens = unpack(sequence["ids"])
        num_tokens = sequence["n_tokens"]
        assert tokens[num_tokens:] == [7] * (
            0 if num_tokens.bit_count() == 1 else 100 - num_tokens
        )
        for offset, doc_id, start, length in sequence["spans"]:
            pieces_by_doc[doc_id].append((start, tokens[offset : offset + length]))
    for doc_id, expected_tokens in zip(
        ids, reference_token_ids(Tokenizer.from_file(path), texts)
    ):
        actual_tokens = [
            token for _, piece in sorted(pieces_by_doc[doc_id]) for token in piece
        ]
        assert actual_tokens == [*expected_tokens, 2] * ids.count(doc_id)


def test_pads_sequences_unless_length_is_power_of_two(spark):
    pieces_df = spark.createDataFrame(
        [(1, 0, 13), (2, 0, 8)], "doc_id bigint, start bigint, length bigint"
    )
    placed_df = place_pieces(with_conflicting_columns(pieces_df), window=16)
    assert dict(placed_df.select("doc_id", "padded_length").collect()) == {1: 16, 2: 8}


def test_empty_input_returns_no_rows(spark, path):
    assert pack_documents(documents(spark, []), path, end_id=2).isEmpty()
