from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from sheetmill.llm import queries, queries_sql
from sheetmill.llm.exact_dedup import DigestIndex, text_digest
from tests.comparing import bag
from tests.llm.building import (
    LONG_TEXT,
    assert_equals_sql,
    documents,
    get_physical_plan,
    with_conflicting_columns,
)


def collect_dedup_decisions(decisions_df):
    return sorted(
        bag(decisions_df, "doc_id", "keep_id", "group_size", "kept").elements()
    )


def test_query_matches_reference_sql(spark, data_dir):
    assert_equals_sql(
        queries.exact_duplicates(spark, data_dir),
        queries_sql.EXACT_DUPLICATES,
        data_dir,
    )


def test_keeps_longest_duplicate_and_handles_edge_cases(spark, tmp_path):
    rows = [
        (1, "ab"),
        (2, "a\tb\n"),
        (3, " a b"),
        (4, "a\u00a0b"),
        (5, "AB"),
        (6, None),
        (7, ""),
        (8, "\r\n"),
        (9, LONG_TEXT),
        (9, LONG_TEXT),
        (10, LONG_TEXT + "."),
        (None, "a      b"),
    ]
    ids, texts = zip(*rows)
    batch_df = with_conflicting_columns(documents(spark, texts, ids))
    index = DigestIndex(spark, str(tmp_path / "it's an index"), buckets=4)
    decisions_df = index.deduplicate(batch_df)
    assert collect_dedup_decisions(decisions_df) == [
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 2, 3, False),
        (4, 4, 1, True),
        (5, 5, 1, True),
        (6, 8, 3, False),
        (7, 8, 3, False),
        (8, 8, 3, True),
        (9, 9, 1, True),
        (10, 10, 1, True),
    ]
    assert decisions_df.filter("doc_id = 3").first()["digest"] == sha256(b"ab").digest()
    deduped_df = index.drop_duplicates(batch_df)
    assert deduped_df.columns == batch_df.columns
    assert sorted(row["doc_id"] for row in deduped_df.collect()) == [2, 4, 5, 8, 9, 10]


def test_index_persists_and_batch_replay_is_idempotent(spark, tmp_path):
    DigestIndex(spark, str(tmp_path), buckets=3).deduplicate(
        documents(spark, ["old", "other"])
    )
    index = DigestIndex(spark, str(tmp_path), buckets=7)
    assert index.buckets == 3
    batch_df = documents(spark, ["o l d", "new", "new"], [10, 12, 11])
    for _ in range(2):
        assert collect_dedup_decisions(index.deduplicate(batch_df)) == [
            (10, 0, 1, False),
            (11, 11, 2, True),
            (12, 11, 2, False),
        ]
    index_rows = spark.read.parquet(str(tmp_path)).collect()
    assert sorted(row["keep_id"] for row in index_rows) == [0, 1, 11]

    with index.as_table() as table:
        plan = get_physical_plan(
            index.unseen(batch_df.select(text_digest("text").alias("digest")), table)
        )
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("buckets", [None, 5])
def test_compaction_writes_one_sorted_file_per_bucket(spark, tmp_path, buckets):
    index = DigestIndex(spark, str(tmp_path / "grown"), buckets=2)
    for ids in (range(60), range(60, 120)):
        index.deduplicate(documents(spark, [f"text {n}" for n in ids], ids))
    for _ in range(2):
        compacted_index = index.compacted(str(tmp_path / "compact"), buckets)
    file_digests = [
        pq.read_table(f)["digest"].to_pylist()
        for f in tmp_path.glob("compact/*.parquet")
    ]
    non_empty = [digests for digests in file_digests if digests]
    assert len(non_empty) == (buckets or 2) and sum(map(len, non_empty)) == 120
    assert all(digests == sorted(digests) for digests in non_empty)
    assert spark.read.parquet(str(tmp_path / "grown")).count() == 120
    batch_df = documents(spark, ["text 7", "text 77", "new"], [200, 201, 202])
    assert collect_dedup_decisions(compacted_index.deduplicate(batch_df)) == [
        (200, 7, 1, False),
        (201, 77, 1, False),
        (202, 202, 1, True),
    ]


def test_empty_batch_returns_no_rows(spark, tmp_path):
    assert DigestIndex(spark, str(tmp_path)).deduplicate(documents(spark, [])).isEmpty()
