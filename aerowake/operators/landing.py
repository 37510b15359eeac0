"""Process the JSON Lines files that feeds write to landing folders, given as one row per file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowake.functions.json_values import evaluate_once
from aerowake.functions.periods import utc_clock
from aerowake.operators.codec import decode_lines
from aerowake.operators.joins import lookup_join
from aerowake.operators.ordering import get_top_n_per_key

DATA_FILE_PATTERN = "part-*.json"
RECENT_FILE_LIMIT = 5


def is_data_file() -> Column:
    """Check that the file is a completed data file, not a checksum or an in-progress write."""
    return F.col("file_name").like(DATA_FILE_PATTERN.replace("*", "%"))


def parse_valid_files(files: DataFrame) -> DataFrame:
    """Parse records from the files in which every line is blank or a valid JSON object.

    Each file is parsed and validated within its own row, which avoids a shuffle.
    """
    return (
        files.withColumn("text", F.split("file_text", r"\r?\n"))
        .withColumn("record", decode_lines("text"))
        .select(
            "folder",
            "file_id",
            evaluate_once(F.arrays_zip("text", "record")).alias("lines"),
        )
        .filter(
            F.forall(
                "lines", lambda line: line.record.isNotNull() | ~_has_content(line.text)
            )
        )
        .select(
            "folder", "file_id", F.posexplode("lines.record").alias("index", "record")
        )
        .filter(F.col("record").isNotNull())
        .select("folder", "file_id", (F.col("index") + 1).alias("line_no"), "record.*")
    )


def parse_recent_files(
    files: DataFrame, per_folder: int = RECENT_FILE_LIMIT
) -> DataFrame:
    """Parse records from the latest data files in each folder.

    Corrupt files are skipped but still count towards ``per_folder``.
    """
    listing = files.filter(is_data_file()).select("folder", "modified_at", "file_id")
    recent_listing = get_top_n_per_key(
        listing, ["folder"], [F.desc("modified_at"), F.desc("file_id")], per_folder
    )
    recent_files = lookup_join(
        files, recent_listing.select("file_id"), ["file_id"], "semi", skewed=False
    )
    return parse_valid_files(recent_files)


def compute_folder_freshness(files: DataFrame) -> DataFrame:
    """Return each folder's file count and latest modification time, excluding hidden files."""
    visible_mtime = F.when(~F.col("file_name").startswith("."), F.col("modified_at"))
    return (
        files.groupBy("folder")
        .agg(
            F.count(visible_mtime).alias("files"),
            F.max(visible_mtime).alias("newest_at"),
        )
        .withColumn("newest_clock", utc_clock("newest_at"))
    )


def fingerprints(files: DataFrame) -> DataFrame:
    """Return each file's metadata with either a content ``digest`` or a ``skipped`` reason."""
    text = F.col("file_text")
    skip_reason = F.when(~is_data_file(), "ignored").when(~_has_content(text), "empty")
    return files.select(
        "file_id",
        "folder",
        "modified_at",
        skip_reason.alias("skipped"),
        F.when(skip_reason.isNull(), F.unhex(F.sha2(text, 256))).alias("digest"),
    )


def deduplicate_files(listing: DataFrame) -> DataFrame:
    """Return the earliest ``file_id`` per folder and digest in the output of ``fingerprints``."""
    return (
        listing.filter(F.col("digest").isNotNull())
        .groupBy("folder", "digest")
        .agg(F.min(F.struct("modified_at", "file_id"))["file_id"].alias("file_id"))
    )


def classify_files(
    listing: DataFrame, originals: DataFrame, records: DataFrame
) -> DataFrame:
    """Assign each file a status and record count, given the ``records`` loaded from ``originals``.

    Identical content parses identically, so a duplicate is classified from its original's result
    without being parsed.
    """
    record_counts = records.groupBy("file_id").agg(F.count("*").alias("lines"))
    loaded_originals = originals.join(record_counts, "file_id").withColumnRenamed(
        "file_id", "original_id"
    )
    is_original = F.col("file_id") == F.col("original_id")
    load_status = (
        F.when(is_original, "loaded").when(~is_original, "replay").otherwise("corrupt")
    )
    return lookup_join(listing, loaded_originals, ["folder", "digest"]).select(
        "file_id",
        "folder",
        F.coalesce("skipped", load_status).alias("status"),
        F.when(is_original, F.col("lines")).otherwise(0).alias("records"),
    )


def _has_content(text: Column) -> Column:
    return text.rlike(r"[^ \t\r\n]")
