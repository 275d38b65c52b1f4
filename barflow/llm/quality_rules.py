"""Evaluate document quality rules and record failures as bitmasks in a ledger table.

Texts are read once: `evaluate_rules` computes their metrics and sets one bit per failed rule. A policy is a versioned
mask over those bits, so applying another policy or measuring a rule's impact reads only the narrow ledger.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.llm.columns import (
    pack_rows,
    sanitize_text,
    trimmed,
    unpack_rows,
    split_words,
)
from barflow.sources.reports import publish

# Failure condition for each rule. A rule's position determines its bit in stored ledgers, so add new rules at the end.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 10 * n_words",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "mostly_capitals": "100 * n_capitals > 50 * n_letters",
}


def rule_bit(rule: str) -> int:
    return 1 << list(RULES).index(rule)


def _fails_any(mask: Column | int) -> Column:
    return F.col("failure_bits").bitwiseAND(mask) != 0


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules. A document is rejected if it fails any of them."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(map(rule_bit, set(self.rules)))

    def rejects(self) -> Column:
        return _fails_any(self.mask)


BASE_POLICY = Policy("v1", ("too_few_words", "repeated_phrases"))
_ADDED_IN_V2 = (
    "many_symbols",
    "repeated_lines",
    "short_words",
    "long_words",
    "few_letters",
    "mostly_capitals",
)
CURRENT_POLICY = Policy("v2", BASE_POLICY.rules + _ADDED_IN_V2)


def _sorted_windows(words: Column) -> Column:
    """Return all word trigrams with their start offsets, sorted so that duplicates are adjacent."""
    n_trigrams = F.greatest(F.size(words) - 2, F.lit(0))
    shifted_words = [
        F.slice(words, position, n_trigrams).alias(f"word{position}")
        for position in (1, 2, 3)
    ]
    starts = F.slice(F.sequence(F.lit(0), n_trigrams), 1, n_trigrams)
    return F.sort_array(F.arrays_zip(*shifted_words, starts.alias("start")))


def _count_repeated_words(windows: Column) -> Column:
    def is_same_trigram(left: Column, right: Column) -> Column:
        return (
            left.word3.eqNullSafe(right.word3)
            & (left.word2 == right.word2)
            & (left.word1 == right.word1)
        )

    def has_duplicate(window: Column, index: Column) -> Column:
        return is_same_trigram(window, F.get(windows, index - 1)) | is_same_trigram(
            window, F.get(windows, index + 1)
        )

    positions = F.transform(
        F.filter(windows, has_duplicate),
        lambda window: F.sequence(window.start, window.start + 2),
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def _metric_columns() -> dict[str, Column]:
    def count_matches(pattern: str) -> Column:
        return F.regexp_count("text", F.lit(pattern))

    return {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
        "n_lines": F.size("lines"),
        "n_letters": F.length("text") - count_matches(r"[^\p{L}\p{M}]"),
        "n_capitals": count_matches(r"\p{Lu}"),
    }


def _with_rule_results(docs: DataFrame) -> DataFrame:
    """Return the packed input rows with their metrics and failure bits."""
    metrics = F.struct(
        *(value.cast("long").alias(name) for name, value in _metric_columns().items())
    )
    bits = [
        F.when(F.expr(condition), rule_bit(rule)).otherwise(0).cast("long")
        for rule, condition in RULES.items()
    ]
    return (
        pack_rows(docs, text=sanitize_text())
        .withColumn("words", split_words(F.col("text")))
        .withColumn(
            "lines", F.filter(F.split("text", "\n"), lambda line: trimmed(line) != "")
        )
        .withColumn("windows", _sorted_windows(F.col("words")))
        # The generator blocks predicate pushdown, which would recompute the metrics for every rule.
        .select("row", F.inline_outer(F.array(metrics)))
        .withColumn(
            "failure_bits", reduce(lambda left, right: left.bitwiseOR(right), bits)
        )
    )


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """Build the ledger (doc_id, metrics and `failure_bits`) from (doc_id, text) rows, without a shuffle.

    Returns one row per input row, including duplicates and rows with a null id. Null text is treated as empty: all its
    metrics are 0 and it fails only `too_few_words`. A value exactly at a threshold passes. Texts are never truncated
    and are processed in O(n log n) time.
    """
    return (
        _with_rule_results(docs.select("doc_id", "text"))
        .select("row.doc_id", "*")
        .drop("row")
    )


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add `kept`, the `policy` version and the names of the policy's `failed_rules` to the ledger."""
    failed_rules = [F.when(_fails_any(rule_bit(rule)), rule) for rule in policy.rules]
    return ledger.withColumns(
        {
            "kept": ~policy.rejects(),
            "policy": F.lit(policy.version),
            "failed_rules": F.array_compact(
                F.array(*failed_rules).cast("array<string>")
            ),
        }
    )


def filter_by_policy(docs: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Return the input rows whose `text` passes the policy, unchanged. Duplicate rows get the same result."""
    return unpack_rows(_with_rule_results(docs).filter(~policy.rejects()))


def compute_ablations(
    ledger: DataFrame, policies: Sequence[Policy] = (BASE_POLICY, CURRENT_POLICY)
) -> DataFrame:
    """Measure the impact of each rule under each policy.

    Returns policy, rule, enforced, n_failed, n_decided, words_decided and implied_bits.

    `n_decided` and `words_decided` count the documents and words whose outcome would change if the rule were removed
    from or added to the policy. `implied_bits` marks the rules that fail whenever this one does (null if it never
    fails), which helps identify redundant rules. An empty ledger produces empty output.
    """
    ablations = [
        F.struct(
            F.lit(policy.version).alias("policy"),
            F.lit(rule).alias("rule"),
            F.lit(rule in policy.rules).alias("enforced"),
            F.lit(rule_bit(rule)).alias("bit"),
            F.lit(policy.mask & ~rule_bit(rule)).alias("others"),
        )
        for policy in policies
        for rule in RULES
    ]
    fails_rule = _fails_any(F.col("bit"))
    is_only_failure = fails_rule & ~_fails_any(F.col("others"))

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    return (
        ledger.groupBy("failure_bits")
        .agg(F.count("*").alias("documents"), F.sum("n_words").alias("words"))
        .select("*", F.inline(F.array(*ablations)))
        .groupBy("policy", "rule", "enforced")
        .agg(
            sum_if("documents", fails_rule).alias("n_failed"),
            sum_if("documents", is_only_failure).alias("n_decided"),
            sum_if("words", is_only_failure).alias("words_decided"),
            F.bit_and(F.when(fails_rule, F.col("failure_bits"))).alias("implied_bits"),
        )
    )


def write_ledger(docs: DataFrame, path: str) -> DataFrame:
    """Publish the ledger to `<path>/ledger` and its ablations to `<path>/ablations`, and return the stored ledger."""
    ledger = publish(evaluate_rules(docs), f"{path}/ledger")
    publish(compute_ablations(ledger), f"{path}/ablations")
    return ledger
