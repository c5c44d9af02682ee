import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sheetmill.llm import queries
from sheetmill.llm.block_max import BlockMaxIndex, SparseRows
from sheetmill.llm.corpus import load
from sheetmill.llm.examples import sample_examples
from sheetmill.llm.quality import fit_quality, filter_by_quality
from sheetmill.llm.toxicity import drop_toxic, fit_toxicity, build_term_bags
from tests.llm.building import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    read_column_by_id,
    documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)

# Made-up placeholders for toxic terms.
INSULTS = ["grok", "snarg", "blurg", "frap"]


def labelled(spark, label_col, values):
    return spark.createDataFrame(
        list(enumerate(values)), f"doc_id bigint, {label_col} int"
    )


def check_holdout_predictions(
    rows, data_dir, label_col, num_folds, holdout_fold, threshold
):
    """Validate a query's output and return the held-out labels, scores and predictions."""
    assert sorted(row["doc_id"] for row in rows) == sorted(
        read_column_by_id(data_dir, "documents", "lang")
    )
    for row in rows:
        assert row["held_out"] == (
            zlib.crc32(str(row["doc_id"]).encode()) % num_folds == holdout_fold
        )
        assert 0 <= row["score"] <= 1 and row["predicted"] == (
            row["score"] >= threshold
        )
    labels = read_column_by_id(data_dir, "labels", label_col)
    holdout = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    return np.array(
        [(labels[row["doc_id"]], row["score"], row["predicted"]) for row in holdout]
    ).T


def test_quality_on_held_out_documents(spark, large_dir):
    scores_df = queries.quality_scores(spark, large_dir)
    labels, _, predicted = check_holdout_predictions(
        scores_df.collect(), large_dir, "quality", 5, 0, 0.3
    )
    assert predicted[labels == 1].mean() > 0.99 and predicted[labels == 0].mean() < 0.05
    assert "Exchange" not in get_physical_plan(scores_df)


def test_toxicity_on_held_out_documents(spark, large_dir):
    rows = queries.toxicity_scores(spark, large_dir).collect()
    labels, scores, predicted = check_holdout_predictions(
        rows, large_dir, "toxic", 3, 1, 0.7
    )
    assert (
        predicted[labels == 1].mean() > 0.85 and predicted[labels == 0].mean() < 0.005
    )
    assert (
        abs(scores.mean() - labels.mean()) < 0.02
        and np.mean((scores - labels) ** 2) < 0.02
    )


@pytest.mark.parametrize(
    "query, holdout",
    [
        (queries.quality_scores, queries.QUALITY_HOLDOUT),
        (queries.toxicity_scores, queries.TOXICITY_HOLDOUT),
    ],
)
def test_held_out_labels_and_metadata_have_no_effect(
    spark, tiny_dir, tmp_path, query, holdout
):
    flipped = {
        name: F.abs(col(name) - holdout.held_out.cast("int"))
        for name in ("quality", "toxic")
    }
    load(spark, tiny_dir, "labels").withColumns(flipped).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df = load(spark, tiny_dir, "documents").select("doc_id", "text").repartition(3)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    expected, actual = (
        dict(query(spark, str(d)).select("doc_id", "score").collect())
        for d in (tiny_dir, tmp_path)
    )
    assert actual == pytest.approx(expected)


def test_sampling_respects_limit_and_skips_invalid_labels(spark):
    docs_df = documents(
        spark, ["a", "z", "b", None, "d", "e", "f"], [0, 0, 1, 2, 3, 4, None]
    )
    rows = [(0, 0), (0, 1), (1, 0), (2, 1), (3, None), (4, 7), (9, 1), (None, 1)]
    labels_df = spark.createDataFrame(rows, "doc_id bigint, toxic int")
    sample_df = sample_examples(docs_df, labels_df, "toxic", 9)
    assert sorted(sample_df.collect()) == [(0, 1, "a"), (1, 0, "b")]
    capped_df = sample_examples(
        documents(spark, ["text"] * 50), labelled(spark, "toxic", [1] * 50), "toxic", 7
    )
    assert capped_df.count() == 7


def test_quality_scores_match_brute_force_knn_on_edge_cases(spark):
    def generate_junk(seed):
        return " ".join(f"{word.upper()}$$" for word in generate_text(seed, 60).split())

    train_df = documents(
        spark,
        [generate_junk(n) if n % 4 == 0 else generate_text(n, 60) for n in range(80)],
    )
    model = fit_quality(
        train_df, labelled(spark, "quality", [int(n % 4 > 0) for n in range(80)])
    )
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        generate_junk(100),
        generate_junk(100),
        generate_text(101, 80),
    ]
    docs_df = with_conflicting_columns(documents(spark, texts, [None] * len(texts)))
    scores = dict(docs_df.select("text", model.score(spark)).collect())
    for text in texts[3:]:
        cosines = model.vectors @ model.embed(pa.array([text]))[0]
        nearest = np.argsort(-cosines)[: model.neighbours]
        expected = np.average(model.labels[nearest], weights=cosines[nearest].clip(0))
        assert scores[text] == pytest.approx(expected, abs=2e-3)
    assert [scores[text] for text in texts[:3]] == pytest.approx([0.75] * 3)
    filtered_df = filter_by_quality(docs_df, model, 0.3)
    assert filtered_df.columns == docs_df.columns
    assert {row["text"] for row in filtered_df.collect()} & set(texts[-2:]) == {
        texts[-1]
    }


def test_toxicity_reports_evidence_and_scans_full_text(spark):
    def make_example(n):
        return generate_text(n, 80) + f" {INSULTS[n % 4]} {INSULTS[n // 4 % 4]}" * (
            n % 3 == 0
        )

    labels_df = labelled(spark, "toxic", [int(n % 3 == 0) for n in range(150)])
    model = fit_toxicity(
        documents(spark, list(map(make_example, range(150)))), labels_df
    )
    toxic_text = LONG_TEXT + " GROK!! (snarg)"
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, toxic_text, toxic_text]
    docs_df = with_conflicting_columns(documents(spark, texts, [None] * len(texts)))
    results = dict(docs_df.select("text", model.verdict(spark)).collect())
    assert all(results[text]["score"] < 0.1 for text in texts[:-2])
    assert results[toxic_text]["score"] > 0.9 and set(results[toxic_text]["terms"]) == {
        "grok",
        "snarg",
    }
    nearest = results[toxic_text]["neighbours"][0]
    assert set(make_example(nearest["doc_id"]).split()[-2:]) == {"grok", "snarg"}
    assert (nearest["cosine"], nearest["toxic_share"]) == (1, 1)
    filtered_df = drop_toxic(docs_df, model, 0.7)
    assert (
        filtered_df.columns == docs_df.columns and filtered_df.count() == len(texts) - 2
    )


def test_stem_is_counted_only_when_repeated():
    texts = pa.array(
        ["Émeute, ÉMEUTES émeu!", None, "émeute émeutes", "", "éme éme éme émeu*"]
    )
    bags = build_term_bags(texts, pa.array(["émeute", "émeu*", "émeut*", "éme"]))
    assert bags.sizes.tolist() == [2, 0, 1, 0, 1]
    assert list(zip(bags.terms, bags.values)) == [(0, 1), (1, 3), (0, 1), (3, 3)]


def test_toxicity_detects_unseen_word_forms(spark):
    def make_word_forms(n, count):
        return "".join(f" {INSULTS[0]}{suffix}{n}" for suffix in "xyz"[:count])

    texts = [
        generate_text(n, 80) + make_word_forms(n, 3 if n % 3 == 0 else n % 2)
        for n in range(150)
    ]
    labels_df = labelled(spark, "toxic", [int(n % 3 == 0) for n in range(150)])
    model = fit_toxicity(documents(spark, texts), labels_df)
    unseen = [
        generate_text(200, 80) + suffix
        for suffix in (" grokked, groks, Grokking", " grokked")
    ]
    toxic_result, clean_result = model.judge(pa.array(unseen)).to_pylist()
    assert toxic_result["score"] > 0.9 and toxic_result["terms"] == ["grok*"]
    assert clean_result["score"] < 0.1 and clean_result["terms"] == []


@pytest.mark.parametrize("changed", [0, 0.05], ids=["exact", "near"])
def test_duplicate_toxic_examples_count_once(spark, changed):
    def make_duplicate(seed):
        edit_mask = np.random.default_rng(seed).random(9000) < changed
        words = (
            f"{pos}x{seed}" if edited else f"{pos}w"
            for pos, edited in enumerate(edit_mask)
        )
        return " ".join([*words, *INSULTS[:2]])

    # All words and insults are synthetic. The 60 duplicates are a third of the labelled examples.
    labels = [int(n % 3 == 0) for n in range(120)]
    suffixes = [
        f" {INSULTS[n % 4]} {INSULTS[(n + 1) % 4]}" * labels[n] for n in range(120)
    ]
    texts = [generate_text(n, 80) + suffix for n, suffix in enumerate(suffixes)]
    baseline_model, duplicated_model = (
        fit_toxicity(
            documents(spark, [*texts, *map(make_duplicate, range(num_copies))]),
            labelled(spark, "toxic", labels + [1] * num_copies),
        )
        for num_copies in (1, 60)
    )
    assert sorted(duplicated_model.vocabulary.to_pylist()) == sorted(INSULTS)
    test_suffixes = [*suffixes[:12:3], make_duplicate(99), "0w 1000w 1001w"]
    unseen = pa.array(
        [f"{generate_text(200, 80)} {suffix}" for suffix in test_suffixes]
    )
    scores = duplicated_model.judge(unseen).field("score").to_pylist()
    assert min(scores[:-1]) > 0.9 and scores[-1] < 0.1
    assert scores == pytest.approx(
        baseline_model.judge(unseen).field("score").to_pylist()
    )


def test_learns_rare_toxic_term_despite_many_higher_precision_terms(spark):
    # Each synthetic word appears in 6 of 30 toxic texts, none of which are near-duplicates.
    rng = np.random.default_rng(0)
    doc_term_mask = rng.permuted(np.tile(np.arange(30) < 6, (9000, 1)), axis=1).T
    long_texts = [
        " ".join(f"{n}w" for n in np.flatnonzero(row)) for row in doc_term_mask
    ]
    texts = [
        *long_texts,
        *(generate_text(n, 80) + " grok" * (n < 5) for n in range(100)),
    ]
    model = fit_toxicity(
        documents(spark, texts), labelled(spark, "toxic", [1] * 35 + [0] * 95)
    )
    (result,) = model.judge(pa.array([generate_text(200, 80) + " grok"])).to_pylist()
    assert result["terms"] == ["grok"] and result["score"] > 0.7


def test_near_duplicates_keep_their_own_labels_and_terms(spark):
    texts = [
        generate_text(n, 200) + suffix
        for n in range(30)
        for suffix in ("", " grok", " snarg")
    ]
    model = fit_toxicity(
        documents(spark, texts), labelled(spark, "toxic", [0, 1, 1] * 30)
    )
    unseen = pa.array(
        [generate_text(200, 200) + suffix for suffix in ("", " grok", " snarg")]
    )
    clean_score, *toxic_scores = model.judge(unseen).field("score").to_pylist()
    assert clean_score < 0.1 and min(toxic_scores) > 0.9


@pytest.mark.parametrize(
    "values, low, high", [([], 0.5, 0.5), ([0, 0, 0], 0, 0.3), ([1], 0.6, 1)]
)
def test_models_handle_empty_or_single_class_training_data(spark, values, low, high):
    docs_df = documents(spark, ["some text", "", "more text"])
    quality = fit_quality(docs_df, labelled(spark, "quality", values)).score(spark)
    toxicity = fit_toxicity(docs_df, labelled(spark, "toxic", values)).verdict(spark)[
        "score"
    ]
    assert all(
        low <= score <= high
        for row in docs_df.select(quality, toxicity).collect()
        for score in row
    )
    assert documents(spark, []).select(quality, toxicity).collect() == []


@pytest.mark.parametrize("k", [1, 5, 700])
def test_block_max_search_matches_brute_force(k):
    def to_sparse(matrix):
        return SparseRows(
            np.count_nonzero(matrix, axis=1), np.nonzero(matrix)[1], matrix[matrix != 0]
        )

    rng = np.random.default_rng(k)
    dense = rng.integers(1, 4, (650, 40)) * (rng.random((650, 40)) < 0.06)
    dense = dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1)
    index_vecs, query_vecs = dense[:600], dense[550:]
    result = BlockMaxIndex(to_sparse(index_vecs), 40, block_size=8).search(
        to_sparse(query_vecs), k
    )
    for rows, cosines, exact in zip(
        result.rows, result.cosines, (query_vecs @ index_vecs.T).round(10)
    ):
        expected = [
            row for row in np.argsort(-exact, kind="stable")[:k] if exact[row] > 0
        ]
        assert rows[rows >= 0].tolist() == expected
        assert cosines[rows >= 0] == pytest.approx(exact[expected])
    assert k > 5 or result.blocks_visited < 100 * 75 / 3
