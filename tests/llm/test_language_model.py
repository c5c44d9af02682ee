import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sheetmill.llm import queries, queries_sql
from sheetmill.llm.language_model import LanguageModel
from tests.llm.building import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    connect_corpus_db,
    documents,
    generate_text,
    with_conflicting_columns,
)


def tokens(text):
    return [*re.findall(rb"[^ \t-\r]+", (text or "").encode().lower()), None]


def echoing(seed, skip=True):
    """Generate trigrams whose first word determines the last, with a random word in between."""
    rng = random.Random(seed)
    open_ids = [rng.randrange(8) for _ in range(60)]
    close_ids = open_ids if skip else [(n + 1) % 8 for n in open_ids]
    return " ".join(
        f"open{a} noise{rng.randrange(3000)} close{b}"
        for a, b in zip(open_ids, close_ids)
    )


TRAINING_TEXTS = [
    *map(echoing, range(200)),
    *(generate_text(n, 50) for n in range(20)),
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
]


@pytest.fixture(scope="module")
def model(spark):
    train_df = with_conflicting_columns(documents(spark, TRAINING_TEXTS))
    return LanguageModel.fit(
        train_df, classes=8, shard_tokens=5000, broadcast_tokens=100
    )


def test_baseline_matches_sql_and_model_outperforms_it_on_holdout(spark, data_dir):
    scores = queries.language_model_scores(spark, data_dir).toArrow().sort_by("doc_id")
    conn = connect_corpus_db(data_dir)
    conn.register("training", scores.filter(~scores["held_out"].to_numpy()))
    expected_columns = conn.sql(
        f"{queries_sql.BASE_SCORES} ORDER BY doc_id"
    ).fetchnumpy()
    for name, expected in expected_columns.items():
        assert scores[name].to_numpy() == pytest.approx(np.asarray(expected), rel=1e-12)
    held_out = scores.filter(scores["held_out"]).to_pandas()
    gain = held_out["score"] - held_out["base_score"]
    assert gain.sum() / held_out["n_tokens"].sum() > 0.1 and (gain > 0).mean() > 0.85


def test_counts_are_exact_beyond_broadcast_limit_on_edge_cases(spark, model):
    counts = Counter(token for text in TRAINING_TEXTS for token in tokens(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, echoing(999), generate_text(999, 50)]
    rows = [*enumerate(texts), (len(texts) - 1, texts[-1]), (None, texts[-2])]
    ids, texts = zip(*rows)
    scored = model.score(
        with_conflicting_columns(documents(spark, texts, ids))
    ).collect()
    assert Counter(row["doc_id"] for row in scored) == Counter(ids)
    for row in scored:
        freqs = [counts[token] for token in tokens(dict(rows)[row["doc_id"]])]
        assert (row["n_tokens"], row["n_known"]) == (
            len(freqs),
            np.count_nonzero(freqs),
        )
        assert row["base_score"] == pytest.approx(
            sum(math.log10((c + 0.5) / smoothed_total) for c in freqs)
        )
        assert -math.inf < row["score"] < 0


def test_skip_gram_features_capture_non_adjacent_dependencies(spark, model):
    docs_df = documents(spark, [echoing(999), echoing(999, skip=False)])
    scores = dict(model.score(docs_df).select("doc_id", "score").collect())
    assert scores[0] - scores[1] > 60


def test_probabilities_sum_to_one(model):
    slots = np.arange(64)
    context = model.lexicon.describe(pa.array(["open1", "noise5", "close1"]))[0]
    features = model.maxent.features(context, np.array([3]))[:, [2] * len(slots)]
    probabilities = 10 ** model.maxent.log10_probabilities(features, slots)
    assert probabilities.sum() == pytest.approx(1, abs=1e-5)

    counts = model.counts.toArrow()
    token_slots = model.lexicon.describe(counts["token"].combine_chunks())[1]
    unseen_mass = model.lexicon.slot_masses - np.bincount(
        token_slots, counts["count"].to_numpy() + 0.5, 64
    )
    assert unseen_mass.tolist() == [0] * 32 + [0.5] * 32


def test_weights_do_not_depend_on_partitioning(spark, model):
    train_df = documents(spark, TRAINING_TEXTS, partitions=7)
    refitted = LanguageModel.fit(
        train_df, classes=8, shard_tokens=5000, broadcast_tokens=100_000
    )
    assert np.array_equal(refitted.maxent.weights, model.maxent.weights)


def test_fit_and_score_handle_empty_input(spark):
    untrained = LanguageModel.fit(documents(spark, []))
    (row,) = untrained.score(documents(spark, ["two words"])).collect()
    assert (row["n_tokens"], row["n_known"], row["base_score"]) == (
        3,
        0,
        pytest.approx(0),
    )
    assert untrained.score(documents(spark, [])).isEmpty()
