"""Data quality expectations: named conditions that warn, drop a row or block publication.

All expectations are evaluated in a single pass over the rows, however many there are.
"""

import json
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    from_json,
    inline,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from sheetmill.functions.arrays import bind, true_condition_names
from sheetmill.functions.text import trimmed_or_null
from sheetmill.functions.values import read_number
from sheetmill.operators.frames import select_with_pushdown_barrier
from sheetmill.sources.layouts import SILVER_RULE_METRICS

WARN, DROP, FAIL = "warn", "drop", "fail"

_RULES_TYPE = (
    "array<struct<rule_name:string,on_failure:string,min_value:double,max_value:double,"
    "allowed:array<string>>>"
)


@dataclass(frozen=True, eq=False)
class Expectation:
    """A data quality rule. A row passes only if the condition is true; null counts as a failure."""

    name: str
    condition: Column
    on_failure: str = DROP


def get_failed_rule_names(expectations: Iterable[Expectation]) -> Column:
    """Return the sorted names of the expectations that a row fails."""
    return true_condition_names(
        {e.name: ~e.condition.eqNullSafe(True) for e in expectations}
    )


def with_failed_rules(
    rows: DataFrame, expectations: Iterable[Expectation]
) -> DataFrame:
    """Add ``failed_rules``, the failed expectations that require dropping the row."""
    drop_rules = (e for e in expectations if e.on_failure == DROP)
    return rows.withColumn("failed_rules", get_failed_rule_names(drop_rules))


def with_warnings(rows: DataFrame, expectations: Iterable[Expectation]) -> DataFrame:
    """Add ``warnings``, the failed expectations that don't drop the row."""
    non_drop_rules = (e for e in expectations if e.on_failure != DROP)
    return rows.withColumn("warnings", get_failed_rule_names(non_drop_rules))


def passes_rules() -> Column:
    """Check whether a row from :func:`with_failed_rules` passes every drop rule."""
    return size("failed_rules") == 0


def count_rule_failures(
    evaluated: DataFrame, expectations: Sequence[Expectation]
) -> DataFrame:
    """Count the rows that fail each expectation, and how many of those are still kept.

    Only the ``failed_rules`` and ``warnings`` columns are read.
    """

    def build_metrics(expectation: Expectation) -> Column:
        result_col = "failed_rules" if expectation.on_failure == DROP else "warnings"
        has_failed = array_contains(result_col, expectation.name)
        counts = count("*"), count_if(has_failed), count_if(has_failed & passes_rules())
        return struct(lit(expectation.name), lit(expectation.on_failure), *counts)

    rule_metrics = array(*map(build_metrics, expectations))
    typed_metrics = rule_metrics.cast(f"array<struct<{SILVER_RULE_METRICS.columns}>>")
    return evaluated.agg(typed_metrics.alias("counts")).select(inline("counts"))


def evaluate_rules(
    rows: DataFrame, rules: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Apply a rules table to the given string columns, adding ``failed_rules`` and ``warnings``.

    Rules with the same column and check kind are evaluated together, as data rather than code. The
    plan size is thus independent of the rule count, and each group prepares its value only once.
    """
    rule_groups = defaultdict(list)
    for rule in rules.filter(_is_valid_rule(columns)).collect():
        rule_groups[rule.column_name, rule.check_kind].append(rule)
    failures = (
        _get_failed_rules_for_check(group, *key) for key, group in rule_groups.items()
    )
    empty_rules = array().cast(_RULES_TYPE)
    evaluated = select_with_pushdown_barrier(
        rows, [struct("*").alias("row")], broken=concat(empty_rules, *failures)
    )

    def get_rule_names(is_drop: bool) -> Column:
        matching = F.filter(
            "broken", lambda rule: rule["on_failure"].eqNullSafe(DROP) == is_drop
        )
        return sort_array(matching["rule_name"])

    return evaluated.select(
        "row.*",
        get_rule_names(True).alias("failed_rules"),
        get_rule_names(False).alias("warnings"),
    )


def rule_outcomes(
    rules: DataFrame, evaluated: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each rule's failure count and outcome, given the output of :func:`evaluate_rules`.

    The outcome is ``passed``, the rule's ``on_failure`` action, or ``invalid`` for an unknown check
    kind or column.
    """
    failed_rule = explode(concat("failed_rules", "warnings")).alias("rule_name")
    counts = evaluated.select(failed_rule).groupBy("rule_name").count()
    n_failed = when(_is_valid_rule(columns), coalesce("count", lit(0)))
    outcome = (
        when(n_failed.isNull(), "invalid")
        .when(n_failed == 0, "passed")
        .otherwise(col("on_failure"))
    )
    return rules.join(counts, "rule_name", "left").select(
        "rule_name", n_failed.alias("n_failed"), outcome.alias("outcome")
    )


def _is_valid_rule(columns: Sequence[str]) -> Column:
    return col("column_name").isin(list(columns)) & col("check_kind").isin(
        list(_CHECKS)
    )


def _get_failed_rules_for_check(
    rules: Sequence[Row], column: str, check_kind: str
) -> Column:
    """Return the failed rules. A blank value fails all ``present`` rules and no others."""
    rules_array = from_json(
        lit(json.dumps([rule.asDict() for rule in rules])), _RULES_TYPE
    )
    extract_value, predicate = _CHECKS[check_kind]

    def filter_failed(value: Column) -> Column:
        return F.filter(
            rules_array, lambda rule: ~predicate(value, rule).eqNullSafe(True)
        )

    def evaluate_text(text: Column) -> Column:
        blank_failures = rules_array if check_kind == "present" else array()
        return when(text.isNull(), blank_failures).otherwise(
            bind(extract_value(text), filter_failed)
        )

    return bind(trimmed_or_null(col(column)), evaluate_text)


def _is_between(number: Column, rule: Column) -> Column:
    low, high = (coalesce(rule[bound], number) for bound in ("min_value", "max_value"))
    return number.between(low, high)


# Maps each check kind to a value extractor for the trimmed text and a (value, rule) predicate.
_CHECKS = {
    "present": (isnotnull, lambda is_present, _: is_present),
    "between": (lambda text: read_number(text).cast("double"), _is_between),
    "one_of": (
        lambda text: text,
        lambda text, rule: array_contains(rule["allowed"], text),
    ),
    "max_length": (
        F.length,
        lambda length, rule: length <= coalesce(rule["max_value"], length),
    ),
}
