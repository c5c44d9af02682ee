import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from sheetmill.llm import queries
from sheetmill.llm.merge_dropout import SPACE_MARK, PieceCodec, PieceModel, merge_draws
from sheetmill.llm.tokenizing import get_tokenizer_path
from tests.llm.building import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    read_column_by_id,
    documents,
    with_conflicting_columns,
)

LONG_RUNS = ["internationalisation" * 5, " " * 70 + "x", "a" * 63, "a" * 64, "=" * 90]


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def model(path):
    return PieceModel(path)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


def encode(model, texts, dropout, key=0):
    keys = np.full(len(texts), key, np.uint64)
    return model.encode(pa.array(texts, pa.string()), keys, dropout).to_pylist()


def reference_encode(processor, text, dropout, key):
    """Encode with brute-force BPE-dropout, rescanning for the best non-dropped merge each step."""
    symbols = list(enumerate(f" {text}".replace(" ", SPACE_MARK)))
    while True:
        candidates = []
        for index, ((offset, left), (_, right)) in enumerate(zip(symbols, symbols[1:])):
            piece_id = processor.piece_to_id(left + right)
            if (
                piece_id
                and merge_draws(np.uint64([key + offset]), np.array([piece_id]))[0]
                >= dropout
            ):
                candidates.append(
                    (-processor.get_score(piece_id), index, offset, left + right)
                )
        if not candidates:
            break
        _, index, offset, merged = min(candidates)
        symbols[index : index + 2] = [(offset, merged)]
    symbol_pieces = (
        [s] if processor.piece_to_id(s) else [f"<0x{b:02X}>" for b in s.encode()]
        for _, s in symbols
    )
    return [
        processor.piece_to_id(piece) for pieces in symbol_pieces for piece in pieces
    ]


def test_ids_match_sentencepiece_without_dropout(model, library, data_dir):
    texts = [
        *read_column_by_id(data_dir, "documents", "text").values(),
        *EDGE_CASE_TEXTS[1:],
        *LONG_RUNS,
    ]
    assert encode(model, texts, 0) == library.encode(texts)


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1])
def test_dropout_matches_brute_force(model, library, dropout):
    texts = [
        *EDGE_CASE_TEXTS[2:],
        *LONG_RUNS,
        "The quick brown foxes were understanding everything.",
    ]
    expected = [reference_encode(library, text, dropout, 77) for text in texts]
    assert encode(model, texts, dropout, 77) == expected


@settings(deadline=None, database=None)
@given(st.lists(st.text() | st.text(f"ab {SPACE_MARK}\n"), min_size=1), st.floats(0, 1))
def test_any_text_decodes_losslessly(model, library, texts, dropout):
    ids = encode(model, texts, dropout)
    assert model.decode(pa.array(ids, pa.list_(pa.int32()))).to_pylist() == texts
    assert [library.decode(row) for row in ids] == texts


def test_ids_vary_with_key_and_seed_but_not_with_partitioning(spark, path):
    codec = PieceCodec(spark, path)
    sentence = "Segmentations differ between documents. " * 20
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, "x" * 20_000, *[sentence] * 4]
    doc_ids = [*range(len(texts) - 2), len(texts) - 3, None]

    def collect_encodings(num_partitions, seed):
        rows = with_conflicting_columns(
            documents(spark, texts, doc_ids, num_partitions)
        )
        rows = rows.select(
            "doc_id", "text", codec.encode("text", "doc_id", 0.2, seed).alias("ids")
        )
        rows = rows.withColumn("back", codec.decode("ids")).collect()
        assert len(rows) == len(texts) and all(
            row["back"] == row["text"] for row in rows
        )
        return {(row["doc_id"], row["text"], tuple(row["ids"] or ())) for row in rows}

    baseline = collect_encodings(1, 0)
    assert baseline == collect_encodings(5, 0) != collect_encodings(1, 1)
    assert len({pieces for _, text, pieces in baseline if text == sentence}) == 3
    assert (
        documents(spark, [])
        .select(codec.decode(codec.encode("text", "doc_id")))
        .collect()
        == []
    )


def test_invalid_ids_decode_to_replacement_character(model, library):
    ids = [
        1,
        *library.encode("a"),
        0,
        None,
        -5,
        10**6,
        library.piece_to_id("<0xC3>"),
        2,
    ]
    assert model.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
        "a" + "\ufffd" * 5
    ]


def test_query_round_trips_every_document(spark, library, tiny_dir):
    texts = read_column_by_id(tiny_dir, "documents", "text")
    rows = queries.dropout_encodings(spark, tiny_dir).collect()
    assert {row["doc_id"]: library.decode(row["ids"]) for row in rows} == texts
    assert all(row["round_trip"] for row in rows)
    baseline_count = sum(map(len, library.encode(list(texts.values()))))
    assert (
        baseline_count * 1.02
        < sum(row["n_tokens"] for row in rows)
        < baseline_count * 1.3
    )
