"""Report queries that run each corpus operator on a table directory, given ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowake.llm.cotraining import score_quality, train_quality_model
from aerowake.llm.curriculum import build_diverging_schedules, plan_mix
from aerowake.llm.decontamination import find_contamination
from aerowake.llm.frames import read_corpus_table
from aerowake.llm.kneser_ney import train_ngram_model
from aerowake.llm.language import identify_languages, learn_languages
from aerowake.llm.near_duplicates import find_near_duplicate_groups
from aerowake.llm.ngram_scoring import score_documents
from aerowake.llm.rule_ledger import BASE_POLICY, apply_policy, write_quality_metrics
from aerowake.llm.sharding import assign_shards
from aerowake.llm.style_tree import extract_main_text
from aerowake.llm.warc_reader import index_captures, read_warc
from aerowake.llm.warc_writer import write_warc
from aerowake.workspace import create_scratch_dir


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across eight shards balanced by byte size."""
    return shard_manifest(read_corpus_table(spark, data_dir, "documents"))


def shard_manifest(docs: DataFrame, keep_order: bool = False) -> DataFrame:
    """Return the shard assignments for ``docs``.

    The strategy (``law``) is to balance by bytes. It makes no guarantee about adding shards, so
    ``grown_shard`` is null.
    """
    return assign_shards(docs, shards=8, keep_order=keep_order).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the training mix: how many words to use from each document, when and in what order."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = plan_mix(docs, build_diverging_schedules(docs))
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "positions",
        "places",
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, with its length in code points."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the one to keep."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality and toxicity probabilities by co-training on ``labels``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_quality_model(docs, read_corpus_table(spark, data_dir, "labels"))
    return score_quality(docs, model).drop("document")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's key metrics, failure bitmask and result under the current policy."""
    docs = read_corpus_table(spark, data_dir, "documents")
    metrics = write_quality_metrics(
        docs, f"{create_scratch_dir(spark, 'rules')}/ledger"
    )
    return apply_policy(metrics).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~BASE_POLICY.accepts(F.col("failures"))).alias("base_failed"),
        *("kept", "failures", "policy_version"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, folds=4)
    return identify_languages(docs, learn_languages(docs.filter(~is_held_out))).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.coalesce("best_lang", F.lit("und")).alias("lang_pred"),
        F.col("margin").alias("score"),
        "rejected",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, then read them back and index the captures."""
    warc_dir = create_scratch_dir(spark, "warc")
    write_warc(read_corpus_table(spark, data_dir, "pages"), warc_dir)
    return index_captures(read_warc(spark, warc_dir)).drop("url")


def perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a trigram model, holding out a tenth of them from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, folds=10)
    model = train_ngram_model(
        docs.filter(~is_held_out), create_scratch_dir(spark, "ngram-model")
    )
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        *("n_tokens", "n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        *("base_score", "score", "perplexity"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap benchmark items, and which items match."""
    tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(*tables).select(
        *("doc_id", "n_words", "n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def _in_fold(fold: int, folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns it to ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)
