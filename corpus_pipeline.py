"""Five-stage pipeline that turns raw documents into training shards.

Every stage is written as Parquet and read back by the next, so losing an executor recomputes at
most the current stage. All stages but the last return rows of the documents table and preserve
any extra columns, regardless of their names. Texts are never truncated for evaluation, and empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from aerowake.llm.cotraining import drop_low_quality, train_quality_model
from aerowake.llm.curriculum import build_diverging_schedules, mix
from aerowake.llm.decontamination import drop_contaminated
from aerowake.llm.frames import read_corpus_table
from aerowake.llm.near_duplicates import drop_near_duplicates
from aerowake.llm.queries import shard_manifest
from aerowake.sources.tables import get_table_path
from aerowake.workspace import create_scratch_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the co-trained classifier flags as low quality or toxic.

    Rows are scored independently, even with a null or duplicate id. Null text is treated as empty.
    """
    model = train_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return drop_low_quality(docs, model)


def keep_originals(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate group.

    Duplicate rows collapse to one. Documents with no words or a null id are always kept.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the text.

    Rows are evaluated independently, and a row with no words counts as uncontaminated.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, resampled according to each source's weight schedule.

    Null is treated as its own source, duplicate rows count as separate documents, and documents
    with no words are dropped.
    """
    return mix(docs, build_diverging_schedules(docs)).select("document.*")


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row of the mix a shard and a slot that preserves the training order.

    Identical texts share a shard, and null text is treated as empty. Duplicates get separate slots.
    """
    return shard_manifest(docs, keep_order=True)


STAGES = [
    ("quality_classifier", keep_good),
    ("minhash_near_dedup", keep_originals),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
    ("sharding", place_in_shards),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run all stages using the ``documents``, ``labels`` and ``benchmark`` tables in ``sf_dir``.

    Each stage writes a new table under ``output``. If omitted, the tables go to the shared
    checkpoint directory and are retained until the application exits. Returns the final table.
    """
    output = output or create_scratch_dir(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(get_table_path(output, name))
        docs = spark.read.parquet(get_table_path(output, name))
    return docs
