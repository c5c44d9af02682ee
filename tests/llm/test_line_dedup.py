import random
import zlib
from collections import Counter, defaultdict

import pytest

from sheetmill.llm import queries, queries_sql
from sheetmill.llm.line_dedup import drop_repeated_lines, build_keep_bitmaps
from tests.comparing import bag
from tests.llm.building import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    assert_equals_sql,
    documents,
    with_conflicting_columns,
)


def reference_dedup(rows, min_documents, keep_first):
    line_index = defaultdict(set)
    for doc_id, text in rows:
        for position, line in enumerate(
            text.split("\n") if text and doc_id is not None else ()
        ):
            line_index[line.encode().strip().lower()].add((doc_id, position))

    def should_keep(doc_id, position, line):
        occurrences = line_index[key] if (key := line.encode().strip().lower()) else ()
        is_rare = len({doc for doc, _ in occurrences}) < min_documents
        return (
            doc_id is None
            or is_rare
            or (keep_first and min(occurrences) == (doc_id, position))
        )

    def clean_text(doc_id, text):
        return "\n".join(
            line
            for pos, line in enumerate(text.split("\n"))
            if should_keep(doc_id, pos, line)
        )

    return Counter((doc_id, text and clean_text(doc_id, text)) for doc_id, text in rows)


def test_query_matches_reference_sql(spark, data_dir):
    assert_equals_sql(
        queries.boilerplate_lines(spark, data_dir),
        queries_sql.BOILERPLATE_LINES,
        data_dir,
    )


@pytest.mark.parametrize(
    "min_documents, keep_first", [(10, False), (3, False), (2, True), (1, True)]
)
def test_deduplicates_across_batches_and_partitions(
    spark, tiny_batches, min_documents, keep_first
):
    rng = random.Random(min_documents)
    lines = [
        "Common",
        " common\r",
        "",
        " ",
        "É",
        "é",
        *(f"line {n}" for n in range(30)),
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(12))) for _ in range(60)]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, "alone\n" * 30]),
        (0, texts[0]),
        (None, "common"),
    ]
    ids, texts = zip(*rows)
    docs_df = with_conflicting_columns(documents(spark, texts, ids))
    deduped_df = drop_repeated_lines(docs_df, min_documents, keep_first)
    assert deduped_df.columns == docs_df.columns
    assert bag(deduped_df, "doc_id", "text") == reference_dedup(
        rows, min_documents, keep_first
    )


def test_threshold_counts_distinct_documents_not_lines(spark):
    texts = [f"own {n}\nTEN" + "\nnine\nnine" * (n > 0) for n in range(10)]
    cleaned = dict(
        drop_repeated_lines(documents(spark, texts), 10, keep_first=False).collect()
    )
    assert (cleaned[0], cleaned[9]) == ("own 0", "own 9\nnine\nnine")


def test_long_document_has_compact_bitmap(spark):
    (row,) = build_keep_bitmaps(
        documents(spark, [LONG_TEXT.split("\n")[5], LONG_TEXT])
    ).collect()
    bitmap = int.from_bytes(zlib.decompress(row["keep_bitmap"]), "little")
    assert [i for i in range(bitmap.bit_length()) if not bitmap >> i & 1] == [
        5,
        982,
        1959,
        2936,
    ]
    assert (row["doc_id"], row["n_dropped"]) == (1, 4) and len(row["keep_bitmap"]) < 40


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(documents(spark, [])).isEmpty()
