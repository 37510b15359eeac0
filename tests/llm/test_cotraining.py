"""Tests for the co-trained quality classifier."""

import numpy as np
import pytest

from aerowake.llm.cotraining import (
    CoTrainingConfig,
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from aerowake.llm.logistic import fit_calibrated, sigmoid
from aerowake.llm.quality_views import (
    QUANTIZATION_LEVELS,
    extract_view_features,
    view_input_columns,
)
from tests.comparison import get_executed_plan
from tests.llm.corpora import (
    LABELS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    random_text,
    table,
    with_conflicting_columns,
)


def made_up(n):
    """Return a synthetic document and its labels. "Grumblefink" is a placeholder toxic word."""
    is_good, is_toxic = n % 4 > 0, n % 7 == 0
    text = (
        ". ".join(random_text(10 * n + k, 10) for k in range(3 + n % 5))
        + " Grumblefink!" * is_toxic
    )
    text = text if is_good else text.replace(" ", "### ")
    return (n, text, "en", f"site{n % 3}", len(text)), (n, int(is_good), int(is_toxic))


ROWS, TRUTH = zip(*map(made_up, range(800)))


@pytest.fixture(scope="module")
def trained(spark):
    edge_case_labels = [
        (None, 0, 1),
        (5000, 0, 1),
        (1, None, None),
        (4, 1, None),
        (900, 0, 0),
        (906, 1, 0),
    ]
    labels = with_conflicting_columns(
        table(spark, LABELS_SCHEMA, [*TRUTH[:400], *edge_case_labels])
    )
    docs = make_documents_df(spark, [*ROWS, *EDGE_CASE_DOCUMENTS])
    return train_quality_model(
        docs, labels, CoTrainingConfig(max_labelled=350, exchanges=2, lessons=20)
    )


def test_keeps_exactly_the_high_quality_non_toxic_held_out_documents(spark, trained):
    docs = make_documents_df(spark, ROWS[400:])
    filtered_df = drop_low_quality(docs, trained)
    assert filtered_df.columns == docs.columns
    assert get_executed_plan(filtered_df).count(") ArrowEvalPython") == 1
    expected_ids = [
        doc_id for doc_id, is_good, is_toxic in TRUTH[400:] if is_good and not is_toxic
    ]
    assert sorted(row.doc_id for row in filtered_df.collect()) == expected_ids
    assert 0 < trained.pseudo_labels[0] < trained.pseudo_labels[1]


def test_metadata_view_learns_unlabelled_sources_from_content_view(spark):
    def make_document(doc_id):
        source_type = "library" if doc_id % 4 else "farm"
        text = " ".join(f"w{doc_id:03}{k:02}" for k in range(20))
        return (
            doc_id,
            text if doc_id % 4 else text.upper(),
            "en",
            f"{'old' if doc_id < 400 else 'new'} {source_type}",
        )

    docs = make_documents_df(spark, map(make_document, range(800)))
    labels = table(spark, LABELS_SCHEMA, [label[:2] for label in TRUTH[:400]])
    [unlabelled_batch] = (
        docs.filter("doc_id = 400").select(*view_input_columns()).toArrow().to_batches()
    )

    def score_unlabelled_source(num_rounds):
        model = train_quality_model(
            docs, labels, CoTrainingConfig(exchanges=num_rounds)
        )
        _, metadata = extract_view_features(
            unlabelled_batch, unlabelled_batch["text"].to_pylist(), model.cues
        )
        return sigmoid(
            model.classifiers["quality", "metadata"].log_odds(
                metadata / QUANTIZATION_LEVELS
            )
        )

    assert score_unlabelled_source(0) > 0.4 and score_unlabelled_source(1) < 0.2


def test_edge_case_rows_get_valid_probabilities(spark, trained):
    scored = score_quality(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS), trained
    ).collect()
    assert len(scored) == len(EDGE_CASE_DOCUMENTS)
    assert all(
        0 <= row.quality_score <= 1 and 0 <= row.toxic_score <= 1 for row in scored
    )
    assert score_quality(make_documents_df(spark), trained).collect() == []


@pytest.mark.parametrize("rows, labels", [((), ()), (ROWS[:9], [(1, 1, 0), (2, 1, 0)])])
def test_keeps_all_documents_when_trained_without_low_quality_or_toxic_labels(
    spark, rows, labels
):
    config = CoTrainingConfig(exchanges=1)
    model = train_quality_model(
        make_documents_df(spark, rows), table(spark, LABELS_SCHEMA, labels), config
    )
    assert drop_low_quality(make_documents_df(spark, ROWS[:9]), model).count() == 9


def test_calibration_recovers_true_probabilities_without_overfitting_noise():
    rng = np.random.default_rng(0)
    features = rng.random((4000, 3))
    true_probs = sigmoid(6 * features[:, 0] - 2)
    model, _ = fit_calibrated(features, rng.binomial(1, true_probs), 4000, 0.03)
    assert np.abs(sigmoid(model.log_odds(features)) - true_probs).mean() < 0.02

    noise = rng.random((120, 80))
    model, _ = fit_calibrated(noise, rng.binomial(1, 0.5, 120), 120, 0.03)
    assert np.abs(sigmoid(model.log_odds(rng.random((500, 80)))) - 0.5).mean() < 0.15
