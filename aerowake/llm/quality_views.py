"""Feature extraction for the two co-training views of a document: content and metadata.

Every feature lies in the range [0, 1] and is quantized to one byte.
"""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from aerowake.llm.frames import utf8
from aerowake.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts, count_bytes

VIEWS = ("content", "metadata")
QUANTIZATION_LEVELS = 255

_CHARACTER_CLASSES = (
    *(
        list(chars.encode())
        for chars in (string.ascii_lowercase, string.ascii_uppercase)
    ),
    *(
        list(chars.encode())
        for chars in (string.digits, ".", ",;:", "!?", "|", "#*$%&<>")
    ),
    list(string.punctuation.encode()),
    list(range(128, 256)),
)
_REPEAT_WIDTHS = (1, 5)
# Cue words are selected and fitted on the same sample. A small feature value limits overfitting.
_CUE_VALUE = 0.25
_CATEGORY_BUCKETS = {"source": 64, "lang": 16}
_MAX_LOG_VALUE = 20


def view_input_columns() -> list[Column]:
    """Return the input columns required by :func:`extract_view_features`."""
    bucket_columns = (
        F.pmod(F.hash(name), n_buckets).alias(name)
        for name, n_buckets in _CATEGORY_BUCKETS.items()
    )
    return [
        utf8(),
        *bucket_columns,
        F.greatest("n_chars", F.lit(0)).cast("long").alias("n_chars"),
    ]


def extract_view_features(
    batch: pa.RecordBatch, texts: Sequence[bytes], cue_hashes: np.ndarray
) -> list[np.ndarray]:
    """Return a uint8 feature matrix per view. ``cue_hashes`` holds the sorted cue word hashes."""
    byte_counts = count_bytes(texts)
    views = _extract_content_features(
        texts, byte_counts, cue_hashes
    ), _extract_metadata_features(batch, byte_counts)
    return [
        np.rint(np.clip(view, 0, 1) * QUANTIZATION_LEVELS).astype(np.uint8)
        for view in views
    ]


def extract_content_words(texts: Sequence[bytes]) -> TokenizedTexts:
    """Tokenize texts into words, dropping punctuation and lowercasing ASCII letters."""
    return TokenizedTexts([text.lower() for text in texts], ALPHANUMERIC_TABLE)


def _extract_content_features(
    texts: Sequence[bytes], byte_counts: np.ndarray, cue_hashes: np.ndarray
) -> np.ndarray:
    """Extract character class, word length, repetition and cue word features."""
    words = extract_content_words(texts)
    n_bytes = np.maximum(byte_counts.sum(axis=1), 1)
    char_features = [
        np.sqrt(byte_counts[:, char_class].sum(axis=1) / n_bytes)
        for char_class in _CHARACTER_CLASSES
    ]
    word_masks = [
        words.lengths <= 3,
        words.lengths >= 12,
        *map(words.in_repeats, _REPEAT_WIDTHS),
    ]
    word_ratios = [
        words.per_text(mask) / np.maximum(words.counts, 1) for mask in word_masks
    ]

    cue_features = np.zeros((len(texts), len(cue_hashes)))
    if len(cue_hashes):
        cue_indices = np.minimum(
            np.searchsorted(cue_hashes, words.hashes), len(cue_hashes) - 1
        )
        is_cue = cue_hashes[cue_indices] == words.hashes
        cue_features[words.owners()[is_cue], cue_indices[is_cue]] = _CUE_VALUE
    return np.column_stack([*char_features, *word_ratios, cue_features])


def _extract_metadata_features(
    batch: pa.RecordBatch, byte_counts: np.ndarray
) -> np.ndarray:
    """Extract features for source, language, declared length, and line and sentence layout."""
    n_bytes = byte_counts.sum(axis=1)
    declared_length = batch["n_chars"].to_numpy()
    n_lines, n_words, n_sentences = (
        byte_counts[:, ord(delimiter)] + 1 for delimiter in "\n ."
    )
    size_features = [
        declared_length,
        np.abs(declared_length - n_bytes),
        n_lines,
        n_bytes / n_lines,
        n_bytes / n_sentences,
    ]
    one_hot_features = [
        np.eye(n_buckets)[batch[name].to_numpy()]
        for name, n_buckets in _CATEGORY_BUCKETS.items()
    ]
    return np.column_stack(
        [
            *(np.log2(1.0 + value) / _MAX_LOG_VALUE for value in size_features),
            np.sqrt(n_words / (n_bytes + 1)),
            np.sqrt(n_sentences / n_words),
            n_lines == 1,
            *one_hot_features,
        ]
    )
