"""Document quality classifier trained with co-training (Blum and Mitchell, 1998).

One classifier uses a document's content and another uses its metadata. In each round, both score
all unlabelled documents, and a sample of each one's high-confidence predictions becomes
pseudo-labels for the other. The two calibrated views are then blended into a single probability.
Both targets, ``quality`` and ``toxic``, are trained in the same passes over the data.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowake.llm.frames import ScratchStorage, checkpoint_with_metrics, row_as_struct
from aerowake.llm.logistic import LinearModel, calibrate, fit_calibrated, sigmoid
from aerowake.llm.quality_views import (
    QUANTIZATION_LEVELS,
    VIEWS,
    extract_content_words,
    extract_view_features,
    view_input_columns,
)
from aerowake.llm.words import sorted_unique, iter_text_chunks
from aerowake.operators.ordering import get_top_n_per_key

# Each target and its default score, used when no document is labelled for it.
TARGETS = {"quality": 1.0, "toxic": 0.0}

_MINHASH_SHINGLE_SIZE = 5

# Classifiers keyed by (target, view).
Classifiers = dict[tuple[str, str], LinearModel]


@dataclass(frozen=True)
class CoTrainingConfig:
    """Training hyperparameters, which also bound the data collected to the driver.

    The driver holds up to ``max_labelled`` labelled documents, sampled by id hash. Each of the
    ``exchanges`` rounds adds about ``lessons`` pseudo-labelled documents per target and view.
    """

    max_labelled: int = 10_000
    cue_words: int = 128
    exchanges: int = 3
    lessons: int = 300
    confidence: float = 0.98
    ridge: float = 0.03


@dataclass(frozen=True)
class QualityModel:
    """Cue words, per-view classifiers, and the per-target models that blend the views."""

    cues: np.ndarray
    classifiers: Classifiers
    blends: dict[str, LinearModel]
    pseudo_labels: tuple[int, ...]

    def scores(self) -> Column:
        """Return a struct column with a document's predicted probability for each target."""

        def score(
            texts: pa.Array, source: pa.Array, lang: pa.Array, n_chars: pa.Array
        ) -> pa.Array:
            columns = {
                "text": texts,
                "source": source,
                "lang": lang,
                "n_chars": n_chars,
            }
            chunks = iter_text_chunks([pa.record_batch(columns)])
            return pa.concat_arrays(
                [self._chances(batch, chunk) for batch, chunk in chunks]
            )

        return_type = ", ".join(f"{target} double" for target in TARGETS)
        # Mark the UDF nondeterministic so Spark doesn't evaluate it twice when filtering on it.
        return (
            F.arrow_udf(score, return_type)
            .asNondeterministic()(*view_input_columns())
            .alias("scores")
        )

    def _chances(self, batch: pa.RecordBatch, texts: Sequence[bytes]) -> pa.StructArray:
        features = dict(zip(VIEWS, extract_view_features(batch, texts, self.cues)))
        probabilities = {
            target: np.full(len(texts), default) for target, default in TARGETS.items()
        }
        for target, blend in self.blends.items():
            logits = [
                self.classifiers[target, view].log_odds(
                    features[view] / QUANTIZATION_LEVELS
                )
                for view in VIEWS
            ]
            probabilities[target] = sigmoid(blend.log_odds(np.column_stack(logits)))
        return pa.record_batch(probabilities).to_struct_array()


def train_quality_model(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Co-train on ``docs``, some of which have ``labels`` (``doc_id, quality, toxic``, 0 or 1).

    Null labels and labels with unknown or null ids are ignored. Conflicting labels resolve to the
    lowest quality and highest toxicity. Near-duplicates are deduplicated so that they can't
    dominate training. If a target has no labels, every document passes it.
    """
    labels = labels.filter(F.col("doc_id").isNotNull()).groupBy("doc_id")
    labels = labels.agg(
        F.min("quality").alias("quality"), F.max("toxic").alias("toxic")
    )
    labels = labels.dropna("all", subset=list(TARGETS))
    inputs = docs.select("doc_id", *view_input_columns())

    sample, class_counts = _sample_labelled_docs(inputs, labels, config.max_labelled)
    cues = _select_cue_words(sample, class_counts, config.cue_words)
    labelled = _with_view_features(sample, cues, "family", *TARGETS).toArrow()
    labelled = labelled.sort_by([(name, "ascending") for name in ("family", *TARGETS)])
    classifiers, blends = _fit_view_classifiers(labelled, None, config.ridge)

    pseudo_label_counts = []
    with ScratchStorage(docs.sparkSession, "co-training") as scratch:
        unlabelled = _with_view_features(inputs, cues, "doc_id").join(
            labels, "doc_id", "anti"
        )
        unlabelled = scratch.store("unlabelled", unlabelled.select(*VIEWS).distinct())
        for round_number in range(1, config.exchanges + 1):
            quotas = _compute_pseudo_label_quotas(
                labelled, round_number * config.lessons
            )
            pseudo_labels = _sample_pseudo_labels(
                unlabelled, classifiers, quotas, config.confidence
            )
            classifiers, blends = _fit_view_classifiers(
                labelled, pseudo_labels, config.ridge
            )
            pseudo_label_counts.append(len(pseudo_labels))
    return QualityModel(cues, classifiers, blends, tuple(pseudo_label_counts))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id, quality_score, toxic_score, kept, document`` per document, without a shuffle.

    ``kept`` is true if the probabilities of being high quality and of being non-toxic both reach
    ``threshold``. Null text is treated as empty, a null source or language as its own category,
    and a null or negative length as 0. Rows are scored independently, including those with null
    or duplicate ids. Empty input returns no rows.
    """
    quality_score = F.col("scores.quality")
    toxic_score = F.col("scores.toxic")
    return docs.select("doc_id", model.scores(), row_as_struct()).select(
        "doc_id",
        quality_score.alias("quality_score"),
        toxic_score.alias("toxic_score"),
        (F.least(quality_score, 1 - toxic_score) >= threshold).alias("kept"),
        "document",
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`score_quality` marks as ``kept``."""
    return score_quality(docs, model, threshold).filter("kept").select("document.*")


def _sample_labelled_docs(
    inputs: DataFrame, labels: DataFrame, sample_size: int
) -> tuple[DataFrame, dict]:
    """Return a deduplicated labelled sample with distinct ``words``, and its class counts.

    The deduplication key ``family`` is the minimum shingle hash (MinHash), which near-duplicates
    usually share.
    """

    def add_minhash_and_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_chunks(batches):
            words = extract_content_words(texts)
            word_hashes, shingle_hashes = words.hashes.view(np.int64), words.windows(
                _MINHASH_SHINGLE_SIZE
            )
            spans = list(pairwise(words.bounds))
            minhashes = [
                (
                    shingle_hashes[start : end - _MINHASH_SHINGLE_SIZE + 1]
                    .view(np.int64)
                    .min()
                    if end - start >= _MINHASH_SHINGLE_SIZE
                    else word_hashes[start:end].sum()
                )
                for start, end in spans
            ]
            distinct_words = pa.array(
                [sorted_unique(word_hashes[start:end]) for start, end in spans]
            )
            yield batch.append_column("family", pa.array(minhashes)).append_column(
                "words", distinct_words
            )

    sampled_labels = labels.orderBy(F.xxhash64("doc_id")).limit(sample_size)
    labelled = inputs.join(F.broadcast(sampled_labels), "doc_id")
    schema = f"{labelled.schema.toDDL()}, family long, words array<long>"
    labelled = labelled.mapInArrow(add_minhash_and_words, schema)
    order_cols = [F.col("doc_id"), F.xxhash64(*inputs.columns)]
    class_counts = {
        f"{t}_{c}": F.count_if(F.col(t) == c) for t, c in product(TARGETS, (0, 1))
    }
    return checkpoint_with_metrics(
        get_top_n_per_key(labelled, ["family", *TARGETS], order_cols, 1), **class_counts
    )


def _select_cue_words(
    sample: DataFrame, class_counts: dict[str, int], top_n: int
) -> np.ndarray:
    """Select the ``top_n`` words with the highest information gain for each target."""

    def weighted_entropy(negatives: Column, positives: Column) -> Column:
        terms = (
            F.zeroifnull(n * F.log(n))
            for n in (negatives + positives, negatives, positives)
        )
        return next(terms) - sum(terms)

    doc_counts = (
        F.count_if(F.col(t) == c).alias(f"{t}_{c}") for t, c in product(TARGETS, (0, 1))
    )
    word_stats = (
        sample.select(F.explode("words").alias("word"), *TARGETS)
        .groupBy("word")
        .agg(*doc_counts)
    )
    top_words = []
    for target in TARGETS:
        with_word = [F.col(f"{target}_{label}") for label in (0, 1)]
        without_word = [
            class_counts[f"{target}_{label}"] - with_word[label] for label in (0, 1)
        ]
        top_words.append(
            word_stats.orderBy(
                weighted_entropy(*with_word) + weighted_entropy(*without_word), "word"
            ).limit(top_n)
        )
    return sorted_unique(
        DataFrame.union(*top_words).toArrow()["word"].to_numpy().view(np.uint64)
    )


def _with_view_features(
    inputs: DataFrame, cues: np.ndarray, *passthrough_cols: str
) -> DataFrame:
    """Return ``passthrough_cols`` plus one binary feature column per view."""

    def encode_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_chunks(batches):
            encoded = (
                [row.tobytes() for row in matrix]
                for matrix in extract_view_features(batch, texts, cues)
            )
            yield pa.record_batch(
                {name: batch[name] for name in passthrough_cols}
                | dict(zip(VIEWS, encoded))
            )

    fields = [
        inputs.select(*passthrough_cols).schema.toDDL(),
        *(f"{view} binary" for view in VIEWS),
    ]
    return inputs.drop("words").mapInArrow(encode_features, ", ".join(fields))


def _decode_features(rows: Sequence[bytes]) -> np.ndarray:
    return (
        np.frombuffer(b"".join(rows), np.uint8).reshape(len(rows), -1)
        / QUANTIZATION_LEVELS
    )


def _fit_view_classifiers(
    labelled: pa.Table, pseudo_labels: pa.Table | None, ridge: float
) -> tuple[Classifiers, dict[str, LinearModel]]:
    """Fit each view on the labelled documents and the pseudo-labels from the other view."""
    classifiers, blends = {}, {}
    for target in TARGETS:
        examples = labelled.filter(pc.field(target).is_valid())
        if not examples:
            continue
        true_labels = examples[target].to_numpy()
        held_out_logits = {}
        for view in VIEWS:
            features = examples[view].to_pylist()
            labels = true_labels
            if pseudo_labels:
                view_pseudo_labels = pseudo_labels.filter(
                    (pc.field("target") == target) & (pc.field("pupil") == view)
                )
                features = features + view_pseudo_labels["features"].to_pylist()
                labels = np.append(true_labels, view_pseudo_labels["label"])
            fit_result = fit_calibrated(
                _decode_features(features), labels, len(true_labels), ridge
            )
            classifiers[target, view], held_out_logits[view] = fit_result
        blends[target] = calibrate(
            np.column_stack(list(held_out_logits.values())), true_labels
        )
    return classifiers, blends


def _compute_pseudo_label_quotas(
    labelled: pa.Table, n_pseudo_labels: int
) -> dict[tuple[str, int], int]:
    """Allocate pseudo-labels per target and class to match the labelled class distribution."""
    class_priors = {
        (t, c): pc.mean(pc.equal(labelled[t], c)).as_py()
        for t, c in product(TARGETS, (0, 1))
    }
    return {
        key: math.ceil(n_pseudo_labels * (prior or 0))
        for key, prior in class_priors.items()
    }


def _sample_pseudo_labels(
    unlabelled: DataFrame,
    classifiers: Classifiers,
    quotas: dict[tuple[str, int], int],
    min_confidence: float,
) -> pa.Table:
    """Sample each view's high-confidence predictions, paired with the other view's features.

    The first pass counts the candidates in each stratum, and the second samples each stratum at
    the rate needed to fill its quota.
    """
    min_logit = math.log(min_confidence / (1 - min_confidence))
    other_view = dict(zip(VIEWS, reversed(VIEWS)))

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            features = {
                view: _decode_features(batch[view].to_pylist()) for view in VIEWS
            }
            for ((target, view), classifier), label in product(
                classifiers.items(), (0, 1)
            ):
                label_logits = classifier.log_odds(features[view]) * (
                    1 if label else -1
                )
                confident_rows = batch.filter(label_logits >= min_logit)
                metadata = {"target": target, "pupil": other_view[view], "label": label}
                yield pa.record_batch(
                    {
                        name: pa.repeat(value, len(confident_rows))
                        for name, value in metadata.items()
                    }
                    | {
                        "draw": confident_rows["draw"],
                        "features": confident_rows[other_view[view]],
                    }
                )

    schema = "target string, pupil string, label long, draw double, features binary"
    uniform_hash = F.xxhash64(*VIEWS) / 2.0**64 + 0.5
    candidates = unlabelled.withColumn("draw", uniform_hash).mapInArrow(
        find_candidates, schema
    )
    stratum = F.concat_ws(" ", "target", "pupil", "label")
    sample_rate = F.lit(0.0)
    for stratum_key, target, label, count in (
        candidates.groupBy(stratum, "target", "label").count().collect()
    ):
        sample_rate = F.when(
            stratum == stratum_key, quotas[target, label] / count
        ).otherwise(sample_rate)
    return candidates.filter(F.col("draw") < sample_rate).toArrow().sort_by("draw")
