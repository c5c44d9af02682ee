"""Map equivalent field labels to a canonical name so that variants don't become separate columns.

Misread spellings are matched by edit distance, and synonyms by the similarity of their values.
Neither step requires an all-pairs comparison.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    inline,
    isnull,
    left,
    length,
    lit,
    lower,
    md5,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    struct,
    substring_index,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
)

from sheetmill.functions.arrays import bind
from sheetmill.functions.records import first_values
from sheetmill.functions.text import fingerprint, null_if_empty
from sheetmill.operators.components import link_by_shared_key, with_component
from sheetmill.operators.day_lines import HEADER_LABELS
from sheetmill.operators.extraction import extract_document_pairs
from sheetmill.operators.frames import join_lookup
from sheetmill.sources.scratch import materialize

# Shorter labels are too often one edit apart by chance, e.g. Date and Rate.
MIN_FUZZY_LENGTH = 5


def cluster_field_labels(documents: DataFrame) -> DataFrame:
    """Cluster the documents' labels by spelling; see :func:`cluster_spellings`."""
    fields = extract_document_pairs(documents).select(
        array_distinct("pairs.field").alias("fields")
    )
    return cluster_spellings(_count_documents(fields))


def cluster_spellings(labels: DataFrame) -> DataFrame:
    """Assign each ``field`` the most frequent spelling in its cluster as ``canonical_field``.

    Labels are linked if they match case-insensitively, or have at least ``MIN_FUZZY_LENGTH``
    characters and are one edit apart. Clusters are the connected components of that graph.
    """
    nodes = materialize(
        labels.withColumn("text", lower("field")).withColumn(
            "node", fingerprint(col("text"))
        )
    )
    fuzzy_candidates = nodes.filter(length("text") >= MIN_FUZZY_LENGTH)
    blocking_keys = fuzzy_candidates.select(
        "node", explode(_one_edit_keys(col("text"))).alias("key")
    )
    clustered = _with_canonical_name(
        with_component(nodes, link_by_shared_key(blocking_keys)), "field"
    )
    return clustered.select(
        "field", "n_documents", col("leader").alias("canonical_field"), "cluster_size"
    )


def field_label_mapping(
    documents: DataFrame, min_agreement: float = 0.6, max_conflict_rate: float = 0.05
) -> DataFrame:
    """Map every label to its canonical ``mapped_field`` and that field's ``silver_column``.

    Spellings are normalized first. A label is then treated as a synonym of a more common one if

    * at least ``min_agreement`` of its value features are most typical of that other label. The
      threshold is halved if both labels end in the same word, since values such as a few people's
      names can be unique to one label.
    * merging them would map two labels to one column in at most ``max_conflict_rate`` of its
      documents. This keeps the approver's name separate from the employee's, and Monday's hours
      from Tuesday's.

    ``method`` records how a label was matched: to ``itself``, by ``spelling`` or by ``values``.
    """
    sheets = materialize(
        extract_document_pairs(documents).select(
            first_values(col("pairs")).alias("record")
        )
    ).withColumn("fields", col("record.field"))
    spellings = materialize(cluster_spellings(_count_documents(sheets)))
    labels = spellings.select(
        "field", col("canonical_field").alias("label"), "n_documents"
    )
    label_counts = labels.groupBy("label").agg(
        F.sum("n_documents").alias("n_documents")
    )
    synonyms = _find_synonyms(sheets, labels, min_agreement, max_conflict_rate)
    edges = synonyms.select(col("label").alias("a"), col("target").alias("b"))
    components = with_component(label_counts.withColumn("node", col("label")), edges)
    clustered = _with_canonical_name(components, "label")
    canonical_labels = clustered.join(synonyms, "label", "left").select(
        "label", "leader", "agreement"
    )
    mapped = materialize(join_lookup(labels, canonical_labels, ["label"], "inner"))
    method = (
        when(col("field") == col("leader"), "itself")
        .when(col("label") == col("leader"), "spelling")
        .otherwise("values")
    )
    return join_lookup(
        mapped, _assign_silver_column_names(mapped), ["leader"], "inner"
    ).select(
        "field",
        "n_documents",
        col("leader").alias("mapped_field"),
        "silver_column",
        method.alias("method"),
        when(method == "values", col("agreement")).alias("agreement"),
    )


def _find_synonyms(
    sheets: DataFrame, labels: DataFrame, min_agreement: float, max_conflict_rate: float
) -> DataFrame:
    """Return each ``label`` that is a synonym of a ``target``, with their ``agreement`` score."""

    def with_label(df: DataFrame) -> DataFrame:
        return join_lookup(df, labels.drop("n_documents"), ["field"], "inner")

    # Pre-aggregate so that each distinct value and each distinct set of fields is processed once.
    value_counts = with_label(
        sheets.select(inline("record")).groupBy("field", "value").count()
    )
    layout_hash = fingerprint(to_json("fields")).alias("layout")
    layouts = sheets.groupBy("fields").count().select(layout_hash, "count", "fields")
    layout_labels = materialize(
        with_label(layouts.withColumn("field", explode("fields")).drop("fields"))
    )
    last_words = [
        lower(substring_index(column, " ", -1)) for column in ("label", "target")
    ]
    threshold = when(last_words[0] == last_words[1], min_agreement / 2).otherwise(
        min_agreement
    )
    synonyms = materialize(
        _find_similar_labels(value_counts).filter(col("agreement") >= threshold)
    )
    # Drop labels that co-occur with their target first, so they don't disqualify other candidates.
    for is_conflict in (array_contains("labels", col("claimed")), size("labels") > 1):
        accepted = _compute_conflict_rates(layout_labels, synonyms, is_conflict).filter(
            col("rate") <= max_conflict_rate
        )
        synonyms = materialize(synonyms.join(accepted, "label", "left_semi"))
    return synonyms


def _count_documents(sheets: DataFrame) -> DataFrame:
    fields = sheets.select(explode("fields").alias("field"))
    return fields.groupBy("field").agg(count("*").alias("n_documents"))


def _one_edit_keys(text: Column) -> Column:
    """Build blocking keys by placing a wildcard at each character and each insertion point.

    Two strings share a key if and only if they are at most one edit apart.
    """

    def build_wildcard_keys(width: int) -> Column:
        def build_key(prefix_length: Column) -> Column:
            prefix = left(text, prefix_length)
            suffix = text.substr(prefix_length + width + 1, length(text))
            return fingerprint(
                concat(prefix_length.cast("string"), lit(":"), prefix, suffix)
            )

        return transform(sequence(lit(0), length(text) - width), build_key)

    return concat(build_wildcard_keys(0), build_wildcard_keys(1))


def _with_canonical_name(members: DataFrame, name_col: str) -> DataFrame:
    """Add each component's ``cluster_size`` and most frequent ``name_col`` value as ``leader``."""
    members = materialize(members)
    most_frequent = F.min(struct((-col("n_documents")).alias("rank"), name_col))[
        name_col
    ]
    canonical_names = members.groupBy("component").agg(
        most_frequent.alias("leader"), count("*").alias("cluster_size")
    )
    return join_lookup(members, canonical_names, ["component"], "inner")


def _extract_value_features(value: Column) -> Column:
    """Extract a value's shape (e.g. ``a-99-a``) and words as features whose weights sum to one."""
    shape = regexp_replace(regexp_replace(value, r"[\p{L}\p{M}]+", "a"), "[0-9]", "9")
    words = regexp_extract_all(lower(value), lit(r"[\p{L}\p{M}]+"), 0)

    def build_weighted_features(tokens: Column) -> Column:
        def build_feature(kind: str, text: Column, weight: Column) -> Column:
            return struct(
                xxhash64(lit(kind), text).alias("trait"), weight.alias("weight")
            )

        shape_weight = when(size(tokens) > 0, 0.5).otherwise(1.0)
        word_features = transform(
            tokens, lambda word: build_feature("word", word, 0.5 / size(tokens))
        )
        return array_append(word_features, build_feature("shape", shape, shape_weight))

    return bind(words, build_weighted_features)


def _find_similar_labels(value_counts: DataFrame) -> DataFrame:
    """Return each label's most similar other label as ``target``, with its vote share as
    ``agreement``. Each feature votes for the label in which it has the highest total weight.
    """
    weights = materialize(
        value_counts.select(
            "label", "count", inline(_extract_value_features(col("value")))
        )
        .groupBy("label", "trait")
        .agg(F.sum(col("weight").cast("decimal(8,6)") * col("count")).alias("weight"))
    )
    top_label = F.max(struct("weight", col("label").alias("target")))["target"]
    feature_targets = weights.groupBy("trait").agg(top_label.alias("target"))
    votes = (
        join_lookup(weights, feature_targets, ["trait"], "inner")
        .groupBy("label", "target")
        .agg(F.sum("weight").alias("votes"))
    )
    best_match = F.max(when(col("target") != col("label"), struct("votes", "target")))
    agreement = try_divide(best_match["votes"], F.sum("votes")).cast("double")
    return votes.groupBy("label").agg(
        best_match["target"].alias("target"), agreement.alias("agreement")
    )


def _compute_conflict_rates(
    layout_labels: DataFrame, candidates: DataFrame, is_conflict: Column
) -> DataFrame:
    """Return the fraction of each candidate label's documents that have a conflict, as ``rate``.

    ``is_conflict`` can reference the target field (``claimed``) and all of a document's ``labels``
    that would map to it.
    """
    target_field = explode(array_compact(array("label", "target")))
    labels_by_target = (
        join_lookup(layout_labels, candidates, ["label"], "left")
        .withColumn("claimed", target_field)
        .groupBy("layout", "count", "claimed")
        # The set size is bounded by the number of labels on one sheet.
        .agg(collect_set("label").alias("labels"))
    )
    n_conflicts = F.sum(when(is_conflict, col("count")).otherwise(0))
    return (
        labels_by_target.withColumn("label", explode("labels"))
        .filter(col("label") != col("claimed"))
        .groupBy("label")
        .agg((n_conflicts / F.sum("count")).alias("rate"))
    )


def _assign_silver_column_names(mapped: DataFrame) -> DataFrame:
    """Assign each ``leader`` a ``silver_column``: its predefined name if known, else snake case.

    On a collision, known labels take precedence, then sort order. The rest get a hash suffix.
    """
    field = col("field")
    known_name = F.min(
        coalesce(*(when(field == label, name) for name, label in HEADER_LABELS.items()))
    )
    words = regexp_extract_all(lower("leader"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    base_name = coalesce("known", null_if_empty(array_join(words, "_")), lit("field"))
    canonical_labels = (
        mapped.groupBy("leader")
        .agg(known_name.alias("known"))
        .withColumn("plain", base_name)
    )
    preferred_label = F.min(struct(isnull("known"), "leader"))["leader"]
    preferred_by_name = canonical_labels.groupBy("plain").agg(
        preferred_label.alias("first")
    )
    suffix = when(col("leader") != col("first"), md5("leader").substr(1, 12))
    return join_lookup(canonical_labels, preferred_by_name, ["plain"], "inner").select(
        "leader", concat_ws("_", "plain", suffix).alias("silver_column")
    )
