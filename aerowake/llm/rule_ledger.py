"""Rule-based quality filtering: metrics are computed once, and policies read a failure bitmask.

Each rule is permanently assigned one bit of ``failures``. Changing a policy or measuring a rule's
impact is therefore a bitwise operation on the stored metrics and never rescans the texts.
"""

import operator
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowake.llm.frames import utf8
from aerowake.llm.words import TokenizedTexts, count_bytes, iter_text_chunks

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_bullet_lines",
    "n_cut_lines",
    "n_upper",
    "n_digits",
    "n_stops",
)

# Failure condition per rule. A rule's position determines its bit, so only append new rules.
RULES = {
    "too_short": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
    "shouting": "100 * n_upper > 40 * word_chars",
    "mostly_digits": "100 * n_digits > 50 * word_chars",
    "mostly_bullets": "n_lines >= 5 AND 100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "n_lines >= 5 AND 100 * n_cut_lines > 30 * n_lines",
    "no_sentences": "n_words >= 100 AND n_stops = 0",
}

_BULLETS = tuple(marker.encode() for marker in ("- ", "* ", "•"))
_ELLIPSES = tuple(marker.encode() for marker in ("...", "…"))
_CHARACTER_CLASSES = {
    "n_symbols": SYMBOLS,
    "n_upper": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_stops": ".!?",
}
# UTF-8 leading bytes, excluding ASCII whitespace.
_WORD_CHARACTER_STARTS = [
    code
    for code in range(256)
    if code >> 6 != 0b10 and chr(code) not in string.whitespace
]


def rule_mask(*names: str) -> int:
    """Return the combined bitmask of the named rules."""
    return reduce(operator.or_, (1 << list(RULES).index(name) for name in names), 0)


@dataclass(frozen=True)
class Policy:
    """Rejects documents that fail any ``fatal`` rule or more than ``tolerated`` ``minor`` rules."""

    version: int
    fatal: int
    minor: int = 0
    tolerated: int = 0

    def accepts(self, failures: Column) -> Column:
        n_minor_failures = F.bit_count(failures.bitwiseAND(self.minor))
        return (failures.bitwiseAND(self.fatal) == 0) & (
            n_minor_failures <= self.tolerated
        )


BASE_POLICY = Policy(1, rule_mask("too_short", "repeated_passages"))
CURRENT_POLICY = Policy(
    2,
    fatal=BASE_POLICY.fatal | rule_mask("many_symbols", "shouting", "mostly_digits"),
    minor=rule_mask(
        "repeated_lines",
        "odd_word_length",
        "mostly_bullets",
        "cut_off_lines",
        "no_sentences",
    ),
    tolerated=1,
)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the full-text ``METRIC_COLUMNS`` and ``failures`` for each document.

    Words are delimited by ASCII whitespace, and blank lines are ignored. ``n_repeat_words`` counts
    the words covered by five-word windows that occur at least twice in the text.

    A null or empty text has all-zero metrics and fails ``too_short``. Rows are processed
    independently, including those with null or duplicate ids. Empty input returns no rows.
    """

    def compute_batch_metrics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_chunks(batches):
            columns = {"doc_id": batch["doc_id"]} | _compute_text_metrics(texts)
            yield pa.record_batch(
                {name: columns[name] for name in ("doc_id", *METRIC_COLUMNS)}
            )

    schema = ", ".join(
        [docs.select("doc_id").schema.toDDL(), *(f"{m} long" for m in METRIC_COLUMNS)]
    )
    failure_bits = (
        F.expr(condition).cast("long") * rule_mask(name)
        for name, condition in RULES.items()
    )
    metrics = docs.select("doc_id", utf8()).mapInArrow(compute_batch_metrics, schema)
    return metrics.withColumn(
        "failures", reduce(lambda a, b: a.bitwiseOR(b), failure_bits)
    )


def write_quality_metrics(docs: DataFrame, path: str) -> DataFrame:
    """Write the quality metrics for ``docs`` as Parquet to a new path and read them back."""
    metrics = compute_quality_metrics(docs)
    metrics.write.parquet(path)
    return docs.sparkSession.read.schema(metrics.schema).parquet(path)


def apply_policy(metrics: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add the policy's ``kept`` decision and ``policy_version`` to the metrics."""
    is_kept = policy.accepts(F.col("failures"))
    return metrics.withColumns(
        {"kept": is_kept, "policy_version": F.lit(policy.version)}
    )


def compute_rule_ablations(
    metrics: DataFrame, policy: Policy = CURRENT_POLICY
) -> DataFrame:
    """Measure the impact of removing each rule from ``policy``. Empty input returns no rows.

    ``n_failed`` counts the documents that fail the rule. Without it the policy would keep
    ``n_regained`` more documents, containing ``words_regained`` words. ``always_with`` and
    ``ever_with`` are the bitwise AND and OR of the failing documents' bitmasks. The metrics are
    pre-aggregated to one row per distinct bitmask.
    """
    totals_by_bitmask = metrics.groupBy("failures").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rules = (
        F.struct(
            F.lit(name).alias("rule"), F.lit(rule_mask(name)).cast("long").alias("mask")
        )
        for name in RULES
    )
    failures, mask = F.col("failures"), F.col("mask")
    fails_rule = failures.bitwiseAND(mask) != 0
    is_regained = policy.accepts(
        failures.bitwiseAND(F.bitwise_not(mask))
    ) & ~policy.accepts(failures)
    return (
        totals_by_bitmask.select("*", F.inline(F.array(*rules)))
        .groupBy("rule", "mask")
        .agg(
            F.sum(fails_rule.cast("long") * F.col("docs")).alias("n_failed"),
            F.sum(is_regained.cast("long") * F.col("docs")).alias("n_regained"),
            F.sum(is_regained.cast("long") * F.col("words")).alias("words_regained"),
            F.bit_and(F.when(fails_rule, failures)).alias("always_with"),
            F.bit_or(F.when(fails_rule, failures)).alias("ever_with"),
        )
    )


def _compute_text_metrics(texts: Sequence[bytes]) -> dict[str, np.ndarray]:
    words = TokenizedTexts(texts)
    byte_counts = count_bytes(texts)
    n_lines, n_duplicates, n_bullets, n_truncated = np.array(
        [_compute_line_metrics(text) for text in texts]
    ).T
    return {
        "n_words": words.counts,
        "word_chars": byte_counts[:, _WORD_CHARACTER_STARTS].sum(axis=1),
        "n_repeat_words": words.per_text(words.in_repeats(REPEAT_WINDOW)),
        "n_lines": n_lines,
        "n_dup_lines": n_duplicates,
        "n_bullet_lines": n_bullets,
        "n_cut_lines": n_truncated,
    } | {
        name: byte_counts[:, list(chars.encode())].sum(axis=1)
        for name, chars in _CHARACTER_CLASSES.items()
    }


def _compute_line_metrics(text: bytes) -> tuple[int, int, int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_bullets = sum(line.lstrip().startswith(_BULLETS) for line in lines)
    n_truncated = sum(line.rstrip().endswith(_ELLIPSES) for line in lines)
    return len(lines), len(lines) - len(set(lines)), n_bullets, n_truncated
