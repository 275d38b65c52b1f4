import random
import re
from collections import Counter

from barflow.llm.quality_rules import (
    BASE_POLICY,
    CURRENT_POLICY,
    RULES,
    Policy,
    compute_ablations,
    apply_policy,
    evaluate_rules,
    filter_by_policy,
    rule_bit,
)
from tests.llm.support import (
    documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_records, collect_sorted_tuples

CLEAN_TEXT = generate_text(0, 60)
FAILING_TEXTS = {
    "too_few_words": generate_text(1, 49),
    "repeated_phrases": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "many_symbols": CLEAN_TEXT.replace(" ", "# ", 7),
    "repeated_lines": CLEAN_TEXT + "\nagain" * 4,
    "short_words": " ".join(word[:2] for word in CLEAN_TEXT.split()),
    "long_words": " ".join(word * 3 for word in CLEAN_TEXT.split()),
    "few_letters": " ".join(str(10_000 + i) for i in range(60)),
    "mostly_capitals": CLEAN_TEXT.upper(),
}


def compute_reference_metrics(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        None,
        "",
        " \n\t",
        "a",
        "a a a",
        "a a a a",
        "x\n \n \nx\nx ",
        "é 😀 <b>\r\n",
        generate_text(2, 100_000) * 2,
    ]
    texts += [
        "".join(rng.choices(["a", "b", "#", " ", " ", "\n", "\x0b"], k=80))
        for _ in range(200)
    ]
    rule_results_df = evaluate_rules(documents(spark, enumerate(texts)))
    actual = collect_sorted_tuples(
        rule_results_df,
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert actual == [
        (doc_id, *compute_reference_metrics(text)) for doc_id, text in enumerate(texts)
    ]


def test_each_rule_sets_its_own_failure_bit(spark):
    result_df = apply_policy(
        evaluate_rules(
            documents(spark, enumerate([*FAILING_TEXTS.values(), CLEAN_TEXT, None]))
        )
    )
    expected = [
        (doc_id, rule_bit(rule), False, [rule]) for doc_id, rule in enumerate(RULES)
    ]
    expected += [(8, 0, True, []), (9, 1, False, ["too_few_words"])]
    assert (
        collect_sorted_tuples(
            result_df, "doc_id", "failure_bits", "kept", "failed_rules"
        )
        == expected
    )


def test_values_at_threshold_pass(spark):
    half_repeated = (
        f"{generate_text(3, 15)} {generate_text(4, 30)} {generate_text(3, 15)}"
    )
    rule_results_df = evaluate_rules(
        documents(
            spark,
            enumerate(
                [generate_text(1, 50), half_repeated, CLEAN_TEXT.replace(" ", "# ", 6)]
            ),
        )
    )
    assert collect_sorted_tuples(rule_results_df, "failure_bits") == [(0,)] * 3


def test_ablations_match_toggling_each_rule(spark):
    texts = [
        *FAILING_TEXTS.values(),
        CLEAN_TEXT,
        CLEAN_TEXT,
        generate_text(1, 49).upper(),
        FAILING_TEXTS["many_symbols"].upper(),
    ]
    rule_results_df = evaluate_rules(documents(spark, enumerate(texts)))
    rule_results = collect_sorted_tuples(rule_results_df, "failure_bits", "n_words")
    masks = {policy.version: policy.mask for policy in (BASE_POLICY, CURRENT_POLICY)}
    report = collect_records(compute_ablations(rule_results_df))
    assert len(report) == len(masks) * len(RULES)
    for row in report:
        mask, bit = masks[row["policy"]], rule_bit(row["rule"])
        flipped_word_counts = [
            n_words
            for bits, n_words in rule_results
            if bool(bits & mask) != bool(bits & (mask ^ bit))
        ]
        assert (row["n_decided"], row["words_decided"]) == (
            len(flipped_word_counts),
            sum(flipped_word_counts),
        )
        assert (row["n_failed"], row["implied_bits"]) == (
            sum(bool(bits & bit) for bits, _ in rule_results),
            bit,
        )
    assert apply_policy(rule_results_df, Policy("lenient", ())).filter(
        "kept"
    ).count() == len(texts)


def test_filter_preserves_passing_rows_without_shuffle_or_python_udfs(spark):
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [(1, CLEAN_TEXT), (1, CLEAN_TEXT), (None, CLEAN_TEXT), (2, None), (3, "")],
        )
    )
    filtered_df = filter_by_policy(docs_df)
    assert collect_records(filtered_df) == collect_records(docs_df)[:3]
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(filtered_df))


def test_empty_input(spark):
    empty_df = documents(spark, [])
    assert (
        filter_by_policy(empty_df).count()
        == compute_ablations(evaluate_rules(empty_df)).count()
        == 0
    )
