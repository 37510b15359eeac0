"""Tests for the n-gram model against a pure-Python Kneser-Ney reference implementation."""

import math
import random
from collections import Counter, defaultdict
from functools import reduce

import numpy as np
import pytest

from aerowake.llm.hash_arrays import HashArrays, write_shard
from aerowake.llm.kneser_ney import train_ngram_model
from aerowake.llm.ngram_model import NgramModel
from aerowake.llm.ngram_scoring import score_documents
from aerowake.llm.tallies import Tally
from aerowake.llm.words import mix64
from tests.comparison import get_executed_plan
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_documents_df, tokenize

START, END = " start", " end"


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        self.tokens = Counter(ngram[-1] for ngram in counts.elements())
        self.after = defaultdict(dict)
        self.discounts = {}
        self.totals = {}
        self.freed = {}
        for n in range(order, 0, -1):
            self.discounts[n] = self.estimate(Counter(counts.values()))
            for ngram, count in counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        for context, next_word_counts in self.after.items():
            self.totals[context] = sum(next_word_counts.values())
            discounts = self.discounts[len(context) + 1]
            self.freed[context] = sum(
                discounts[min(count, 3)] for count in next_word_counts.values()
            )

    @staticmethod
    def estimate(n):
        if all(n[k] for k in (1, 2, 3, 4)):
            y = n[1] / (n[1] + 2 * n[2])
            discounts = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def ngrams(self, text):
        padded = [START] * (self.order - 1) + tokenize(text) + [END]
        return list(zip(*(padded[i:] for i in range(self.order))))

    def chance(self, context, word):
        backoff_prob = (
            self.chance(context[1:], word) if context else 1 / (len(self.tokens) + 1)
        )
        if context not in self.totals:
            return backoff_prob
        count = self.after[context].get(word, 0)
        discounted_count = count - self.discounts[len(context) + 1][min(count, 3)]
        return (discounted_count + self.freed[context] * backoff_prob) / self.totals[
            context
        ]

    def figures(self, text):
        ngrams = self.ngrams(text)
        counts = [self.tokens[ngram[-1]] for ngram in ngrams]
        smoothed_total = self.tokens.total() + 0.1 * (len(self.tokens) + 1)
        unigram_log_prob = sum(
            math.log10((count + 0.1) / smoothed_total) for count in counts
        )
        log_prob = sum(
            math.log10(self.chance(ngram[:-1], ngram[-1])) for ngram in ngrams
        )
        return len(ngrams), sum(map(bool, counts)), unigram_log_prob, log_prob


def generate_zipf_texts(seed, count):
    rng = random.Random(seed)
    words = (f"W{int(rng.paretovariate(0.5))}" for _ in range(count * 40))
    return [
        " ".join(next(words) for _ in range(rng.randrange(40))) for _ in range(count)
    ]


def assert_scores_match(spark, model, reference, rows):
    """Assert that both map-side and shuffle-based scoring match the reference model."""
    expected = [(row[0], *reference.figures(row[1])) for row in rows]
    for mapped_shards, expected_shuffles in (model.shards, 0), (
        model.shards - 1,
        2 * model.order - 1,
    ):
        scored_df = score_documents(
            make_documents_df(spark, rows), model, mapped_shards
        )
        assert (
            get_executed_plan(scored_df).count("REBALANCE_PARTITIONS_BY_COL")
            == expected_shuffles
        )
        results = scored_df.collect(), expected
        sorted_results = (
            sorted(result, key=lambda row: repr(tuple(row[:3]))) for result in results
        )
        for actual_row, expected_row in zip(*sorted_results, strict=True):
            assert actual_row[:3] == expected_row[:3] and actual_row[
                3:5
            ] == pytest.approx(expected_row[3:], rel=1e-9)


@pytest.mark.parametrize("order", [1, 3, 5])
def test_scores_match_reference_on_seen_and_unseen_texts(spark, tmp_path, order):
    texts = generate_zipf_texts(1, 400)
    model = train_ngram_model(
        make_documents_df(spark, enumerate(texts)), str(tmp_path), order, 3000
    )
    reference = ReferenceModel(texts, order)
    assert (model.tokens, model.vocabulary_size) == (
        reference.tokens.total(),
        len(reference.tokens),
    )
    assert NgramModel.load(str(tmp_path)) == model
    assert_scores_match(
        spark,
        model,
        reference,
        list(enumerate(texts[:30] + generate_zipf_texts(2, 30))),
    )

    context = ("w1",) * (order - 1)
    assert sum(
        reference.chance(context, word) for word in [*reference.tokens, "?"]
    ) == pytest.approx(1)


def test_training_with_two_stage_shuffle_matches_reference(spark, tmp_path):
    texts = generate_zipf_texts(1, 400)
    docs = make_documents_df(spark, enumerate(texts))
    model = train_ngram_model(docs, str(tmp_path), tokens_per_shard=1200, fan_out=1)
    assert model.shards == 7
    assert_scores_match(spark, model, ReferenceModel(texts, 3), list(enumerate(texts)))


def test_fan_out_is_bounded_in_both_shuffle_stages():
    ngram_counts = Tally.of([np.arange(20_000)], [np.ones(20_000, np.uint8)])
    messages = ngram_counts.blocks(100, span=10, lane=13)
    assert [message["shard"] for message in messages] == list(range(3, 100, 10))
    [partial_sum] = Tally.partial_sums([messages[2]["block"]], 1, 1)
    assert [message["shard"] for message in partial_sum.blocks(100)] == list(
        range(20, 30)
    )


@pytest.mark.parametrize("senders", [0, 1, 300, 301])
def test_blocks_are_aggregated_in_bounded_batches(senders):
    [message] = Tally.of([np.arange(50)], [np.full(50, 2, np.uint8)]).blocks(1)
    partial_sums = list(
        Tally.partial_sums([message["block"]] * senders, 1, 1, rows_at_once=150)
    )
    assert all((partial_sum.counts[0] <= 6).all() for partial_sum in partial_sums)
    assert reduce(Tally.plus, partial_sums).counts[0].tolist() == [
        2 * senders
    ] * 50 * bool(senders)


@pytest.mark.parametrize("bits", [1, 8, 17, 33, 64])
def test_blocks_round_trip_tokens_and_counts_of_any_bit_width(bits):
    indices = np.arange(20_000, dtype=np.uint64)
    tokens = [mix64(indices % 9000) >> 64 - bits, indices % 3]
    counts = indices**3
    blocks = [message["block"] for message in Tally.of(tokens, [counts]).blocks(5)]
    [ngram_counts] = Tally.partial_sums(blocks, 2, 1)
    expected = Counter()
    for *ngram, count in zip(*(column.tolist() for column in (*tokens, counts))):
        expected[tuple(ngram)] += count
    ngrams = zip(*(column.tolist() for column in ngram_counts.tokens))
    assert dict(zip(ngrams, ngram_counts.counts[0].tolist())) == expected


def test_edge_case_rows_are_counted_and_scored(spark, tmp_path):
    model = train_ngram_model(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS), str(tmp_path)
    )
    reference = ReferenceModel([row[1] for row in EDGE_CASE_DOCUMENTS], 3)
    assert_scores_match(spark, model, reference, EDGE_CASE_DOCUMENTS)
    with pytest.raises(FileExistsError):
        train_ngram_model(make_documents_df(spark), str(tmp_path))


def test_handles_empty_training_and_scoring_input(spark, tmp_path):
    model = train_ngram_model(make_documents_df(spark), str(tmp_path))
    assert_scores_match(
        spark, model, ReferenceModel([], 3), [(1, "some words"), (2, None)]
    )
    assert score_documents(make_documents_df(spark), model).collect() == []
    assert (
        score_documents(make_documents_df(spark), model, mapped_shards=0).collect()
        == []
    )


@pytest.mark.parametrize("key_type", [np.uint32, np.uint64])
@pytest.mark.parametrize("count", [0, 1, 5000])
def test_hash_arrays_return_stored_values_and_zeros_for_missing_keys(
    tmp_path, key_type, count
):
    keys = np.sort(mix64(np.arange(count, dtype=np.uint64)))
    for shard in range(3):
        shard_keys = keys[keys % 3 == shard]
        write_shard(
            str(tmp_path),
            shard,
            shard_keys,
            [shard_keys % 7 + 1, shard_keys >> 20],
            key_type,
        )
    table = HashArrays(str(tmp_path), 3, 2)
    assert (table.look_up(keys) == np.column_stack([keys % 7 + 1, keys >> 20])).all()
    assert not table.look_up(
        mix64(np.arange(count, count + 5000, dtype=np.uint64))
    ).any()
