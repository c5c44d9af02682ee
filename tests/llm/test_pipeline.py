import subprocess
import sys
from collections import Counter

import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

import corpus_pipeline
from sheetmill.llm import queries
from sheetmill.llm.corpus import load
from sheetmill.sources.scratch import materialize
from tests.llm.building import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)
from tests.llm.test_line_dedup import reference_dedup
from tests.llm.test_simhash import plain_fingerprint, reference_groups


def stage_results(spark, docs_df, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = materialize(stage(spark, docs_df, data_dir))
        assert name == "packing" or results[name].dtypes == docs_df.dtypes
        docs_df = results[name]
    return results


def test_each_stage_consumes_previous_stage_output(spark, data_dir):
    def get_predicted_ids(query, label):
        return {
            row["doc_id"]
            for row in query(spark, data_dir).collect()
            if row["predicted"] == label
        }

    clean_ids = get_predicted_ids(queries.quality_scores, 1) & get_predicted_ids(
        queries.toxicity_scores, 0
    )
    rows = load(spark, data_dir, "documents").select("doc_id", "text").collect()
    deduped_texts = dict(
        reference_dedup([row for row in rows if row[0] in clean_ids], 10, False).keys()
    )
    groups = reference_groups(
        {doc_id: plain_fingerprint(text) for doc_id, text in deduped_texts.items()}
    )
    keep_ids = sorted(set(groups.values()))
    assert 0.6 * len(rows) < len(keep_ids) < len(clean_ids) < 0.9 * len(rows)

    expected_df = queries.checksummed_pieces(
        documents(spark, [deduped_texts[i] for i in keep_ids], keep_ids)
    )
    packed_df = corpus_pipeline.run(spark, data_dir)
    assert sorted(packed_df.select(expected_df.columns).collect()) == sorted(
        expected_df.collect()
    )
    assert packed_df.agg(F.max(col("offset") + col("length"))).first()[0] == 4096


@pytest.mark.parametrize(
    "texts", [[], [*EDGE_CASE_TEXTS, LONG_TEXT, None]], ids=["empty", "odd"]
)
def test_pipeline_handles_edge_cases_and_empty_input(spark, tiny_dir, texts):
    docs_df = documents(spark, texts, [n or None for n in range(len(texts))]).select(
        "*",
        lit(None).cast("string").alias("lang"),
        lit(None).cast("bigint").alias("n_chars"),
    )
    results = stage_results(
        spark, with_conflicting_columns(docs_df.union(docs_df)), tiny_dir
    )
    assert results["line_dedup"].count() == results["toxicity"].count()
    assert results["line_dedup"].filter("NOT n_chars <=> length(text)").isEmpty()
    id_counts = Counter(
        row["doc_id"] for row in results["simhash_near_dedup"].collect()
    )
    assert id_counts == Counter(
        row["doc_id"] for row in results["packing"].filter("start = 0").collect()
    )
    assert set(id_counts.values()) == ({1} if texts else set())


def test_pickled_models_run_without_package_installed(spark, tiny_dir, tmp_path):
    quality = queries.quality_model(spark, tiny_dir)
    toxicity = queries.toxicity_model(spark, tiny_dir)
    payload = cloudpickle.dumps(
        ([quality.vote, toxicity.judge], pa.array(["some text"]))
    )
    script = (
        "import pickle, sys\n"
        "steps, texts = pickle.load(sys.stdin.buffer)\n"
        "for step in steps: step(texts)"
    )
    subprocess.run(
        [sys.executable, "-I", "-c", script], input=payload, cwd=tmp_path, check=True
    )
