"""Compression-based language identification.

Each language has a Zstandard dictionary of raw text. A document is compressed with every
dictionary and assigned the language that gives the smallest output.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowake.llm.frames import checkpoint_with_metrics, utf8
from aerowake.llm.words import iter_text_chunks
from aerowake.operators.joins import lookup_join
from aerowake.operators.ordering import get_top_n_per_key

SAMPLE_DOCUMENTS = 256
DICTIONARY_BYTES = 128 << 10
MODEL_BYTES = 64 << 20
MIN_MARGIN = 0.03

_COMPRESSION_LEVEL = 5
# Compress in chunks so that the end of a text is as close to the dictionary as its start.
_CHUNK_BYTES = 4096
_SPACE = ord(" ")
_LETTERS_ONLY = bytes(
    code if code > 127 or chr(code).isalpha() else _SPACE for code in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """Raw compression dictionaries by language, most frequent language first."""

    dictionaries: dict[str, bytes]

    def encoded_sizes(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the compressed size in bytes of each full text under each dictionary."""
        chunked_texts = [
            [
                text[start : start + _CHUNK_BYTES]
                for start in range(0, len(text), _CHUNK_BYTES)
            ]
            for text in map(_normalize_text, texts)
        ]
        sizes = np.zeros((len(texts), len(self.dictionaries)))
        for column, content in enumerate(self.dictionaries.values()):
            compress = _build_compressor(content).compress
            sizes[:, column] = [
                sum(len(compress(chunk)) for chunk in chunks)
                for chunks in chunked_texts
            ]
        return sizes


def learn_languages(
    docs: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    dictionary_bytes: int = DICTIONARY_BYTES,
    model_bytes: int = MODEL_BYTES,
) -> LanguageModel:
    """Build a dictionary for each ``lang`` from random excerpts of a sample of its distinct texts.

    Up to ``sample_documents`` texts per language are sampled by hash from all documents. Each
    dictionary is capped at ``dictionary_bytes``, or less if the total would exceed ``model_bytes``.
    Documents with a null language or no letters are ignored, and duplicates count once.
    """
    labelled = docs.filter(F.col("lang").isNotNull() & _has_letter()).select(
        "lang", utf8()
    )
    labelled = labelled.withColumn("draw", F.xxhash64("text"))
    language_counts, metrics = checkpoint_with_metrics(
        labelled.groupBy("lang").agg(F.approx_count_distinct("draw").alias("texts")),
        count=F.count("*"),
    )
    byte_budget = min(dictionary_bytes, model_bytes // max(metrics["count"], 1))
    excerpt_bytes = F.floor(
        byte_budget / F.least("texts", F.lit(sample_documents))
    ).cast("int")
    is_candidate = F.col("draw") / 2.0**64 + 0.5 <= 2 * sample_documents / F.col(
        "texts"
    )
    start = F.pmod(
        "draw", F.greatest(F.length("text") - excerpt_bytes, F.lit(0)) + 1
    ).cast("int")
    excerpt = F.col("text").substr(start + 1, excerpt_bytes).alias("excerpt")
    candidates = lookup_join(labelled, language_counts, ["lang"]).filter(is_candidate)
    candidates = candidates.select("lang", "texts", "draw", excerpt).distinct()
    sample = (
        get_top_n_per_key(candidates, ["lang"], [F.col("draw")], sample_documents)
        .groupBy("lang", "texts")
        .agg(
            F.sort_array(F.collect_list(F.struct("draw", "excerpt")))["excerpt"].alias(
                "excerpts"
            )
        )
    )
    rows = sorted(sample.collect(), key=lambda row: (-row.texts, row.lang))
    return LanguageModel(
        {
            row.lang: _normalize_text(b" ".join(row.excerpts))[:byte_budget]
            for row in rows
        }
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Predict each document's language from its text alone.

    Returns one row per document: ``doc_id, best_lang, margin, rejected, lang``. ``margin`` is the
    fraction of bytes that the best dictionary saves over the second best. Below ``min_margin`` the
    prediction is ``rejected`` and ``lang`` is null; otherwise ``lang`` equals ``best_lang``.

    Ties go to the more frequent language. If the text is null or has no letters, or the model has
    no languages, ``best_lang`` is null and the margin is 0. With a single language the margin is 1.
    Rows are classified independently, including those with null or duplicate ids.
    """
    languages = pa.array([*model.dictionaries, None], pa.string())

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_chunks(batches):
            sizes = np.pad(
                model.encoded_sizes(texts), [(0, 0), (0, 2)], constant_values=np.inf
            )
            best_size, second_size = np.sort(sizes, axis=1)[:, :2].T
            is_valid = batch["has_letter"].to_numpy(zero_copy_only=False) & np.isfinite(
                best_size
            )
            margin = 1 - np.divide(
                best_size, second_size, out=np.ones(len(texts)), where=is_valid
            )
            best_lang = languages.take(pa.array(sizes.argmin(axis=1), mask=~is_valid))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "best_lang": best_lang, "margin": margin}
            )

    schema = f"{docs.select('doc_id').schema.toDDL()}, best_lang string, margin double"
    rejected = F.col("best_lang").isNull() | (F.col("margin") < min_margin)
    return (
        docs.select("doc_id", utf8(), _has_letter().alias("has_letter"))
        .mapInArrow(classify, schema)
        .withColumns(
            {"rejected": rejected, "lang": F.when(~rejected, F.col("best_lang"))}
        )
    )


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def _normalize_text(text: bytes) -> bytes:
    """Lowercase the text and collapse each run of non-letter ASCII characters to one space."""
    lowercased = b" " + text.decode(errors="ignore").lower().encode()
    codes = np.frombuffer(lowercased.translate(_LETTERS_ONLY), np.uint8)
    keep_mask = codes != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    return b" " + codes[keep_mask].tobytes()


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_CHUNK_BYTES,
        dict_size=len(content),
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
