"""Tests for document quality metrics and filtering rules."""

from collections import Counter
from dataclasses import replace

from hypothesis import given, settings
from hypothesis import strategies as st

from aerowake.llm import rule_ledger as rules
from aerowake.llm.words import TokenizedTexts
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    normalize_rows,
    random_text,
    tokenize,
)

SENTENCES = [f"{random_text(n, 12)}." for n in range(8)]

# Synthetic texts that each fail exactly one rule.
FAILING_TEXT_BY_RULE = {
    "too_short": "Just a few words.",
    "repeated_passages": " ".join(SENTENCES + SENTENCES[:2]),
    "many_symbols": " | ".join(random_text(1, 40).split()),
    "repeated_lines": "\nRead on.\n".join(SENTENCES),
    "odd_word_length": " ".join(word * 12 for word in random_text(2, 20).split()),
    "shouting": " ".join(SENTENCES).upper(),
    "mostly_digits": " ".join(map(str, range(1000, 1030))),
    "mostly_bullets": "\n".join(f"• {sentence}" for sentence in SENTENCES),
    "cut_off_lines": "..\n".join(SENTENCES),
    "no_sentences": random_text(3, 120),
}


def reference_text_stats(text):
    words = tokenize(text, lower=False)
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a", "\0", "é" * 5, "b" * 31, " ", "\n"])), min_size=1
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(fragment_lists):
    texts = ["".join(fragments).encode() for fragments in fragment_lists]
    tokenized = TokenizedTexts(texts)
    words = [word for text in texts for word in text.split()]
    assert tokenized.counts.tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(zip(words, tokenized.hashes)))
        == len(set(words))
        == len(set(tokenized.hashes))
    )


def test_metrics_match_reference_implementation(spark):
    texts = [
        *FAILING_TEXT_BY_RULE.values(),
        "a a a a a a",
        "a b c d e",
        "a b c d e",
        "a b c d e A b c d e",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_DOCUMENTS]
    metrics = rules.compute_quality_metrics(
        make_documents_df(spark, rows).coalesce(1)
    ).collect()
    expected = [(row[0], *reference_text_stats(row[1])) for row in rows]
    assert normalize_rows(row[:6] for row in metrics) == normalize_rows(expected)


def test_failure_bitmask_flags_only_the_failed_rule(spark):
    rows = enumerate([*FAILING_TEXT_BY_RULE.values(), "\n".join(SENTENCES)])
    metrics = sorted(
        rules.compute_quality_metrics(make_documents_df(spark, rows)).collect()
    )
    assert [row.failures for row in metrics] == [*map(rules.rule_mask, rules.RULES), 0]


def test_ablations_match_policy_with_each_rule_disabled(spark, tmp_path):
    two_minor_failures = "\n".join(f"- {random_text(n, 20)}" for n in range(8))
    texts = [
        *FAILING_TEXT_BY_RULE.values(),
        two_minor_failures,
        "FEW WORDS",
        None,
        " ".join(SENTENCES),
    ]
    metrics_df = rules.write_quality_metrics(
        make_documents_df(spark, enumerate(texts)), str(tmp_path / "ledger")
    )
    policy = rules.CURRENT_POLICY

    def count_kept(candidate_policy):
        return rules.apply_policy(metrics_df, candidate_policy).filter("kept").count()

    assert (count_kept(rules.BASE_POLICY), count_kept(policy)) == (10, 6)
    ablations = {
        row.rule: row for row in rules.compute_rule_ablations(metrics_df).collect()
    }
    for ablation in ablations.values():
        enabled_mask = ~ablation.mask
        ablated_policy = replace(
            policy, fatal=policy.fatal & enabled_mask, minor=policy.minor & enabled_mask
        )
        assert ablation.n_regained == count_kept(ablated_policy) - 6
    uppercase_ablation = ablations["shouting"]
    assert (uppercase_ablation.n_failed, uppercase_ablation.always_with) == (
        2,
        uppercase_ablation.mask,
    )
    assert uppercase_ablation.ever_with == rules.rule_mask("shouting", "too_short")


def test_empty_input_returns_no_ablations(spark):
    assert (
        rules.compute_rule_ablations(
            rules.compute_quality_metrics(make_documents_df(spark))
        ).collect()
        == []
    )
