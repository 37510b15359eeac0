"""Finding benchmark passages in training documents, with built-in functions only.

The hashes of the benchmark's word windows are broadcast, and every window of every document is
probed where the document is read. Only windows whose hash is in the set leave their task, to be
verified word for word.
"""

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowake.llm.frames import checkpoint_with_metrics, row_as_struct
from aerowake.operators.joins import lookup_join
from aerowake.workspace import materialize

WINDOW_WORDS = 13
MIN_PERCENT = 5
HASHES_PER_SCAN = 2_000_000

# All of ASCII but its letters and digits separates words. The characters are listed singly: Java
# looks those up in one table, but tries ranges one after another, which is many times slower.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = rf"[^{_SEPARATORS}]+"
_MAX_PREFIX_WORDS = 3


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_percent: int = MIN_PERCENT,
    hashes_per_scan: int = HASHES_PER_SCAN,
) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_hit, item_ids, spans, contaminated, document``.

    A window is ``window_words`` consecutive words of an item (``item_id, text``), or a shorter
    item whole; case in A-Z and punctuation don't matter. ``spans`` are the stretches of words
    ``[start, end)``, counted from 0, that occurrences of windows cover, ``n_hit`` words in all. A
    document is ``contaminated`` from ``min_percent`` of its words on. No more than about
    ``hashes_per_scan`` hashes are broadcast at once; a larger benchmark takes several scans.

    Null and empty texts have no words, on either side. An item without an id hits words but isn't
    listed, and items that share an id are listed once. Repeated documents, and those without an
    id, are each judged by their own text. An empty benchmark hits nothing.
    """
    rows = docs.select("doc_id", "text", _document_key(), row_as_struct())
    hits = _find_benchmark_hits(docs, benchmark, window_words, hashes_per_scan)
    n_words = F.zeroifnull(F.regexp_count("text", F.lit(_WORD_PATTERN))).cast("long")
    counted = rows.withColumn("n_words", n_words).drop("text")
    return lookup_join(counted, hits.drop("n_words"), ["key"], skewed=False).select(
        "doc_id",
        "n_words",
        F.zeroifnull("n_hit").alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce(_is_contaminated(min_percent), F.lit(False)).alias("contaminated"),
        "document",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """The rows of ``docs`` that :func:`find_contamination` doesn't call contaminated."""
    hits = _find_benchmark_hits(docs, benchmark, window_words, HASHES_PER_SCAN)
    tainted = hits.filter(_is_contaminated(min_percent)).select("key")
    rows = docs.select(_document_key(), row_as_struct())
    return lookup_join(rows, tainted, ["key"], "anti", skewed=False).select(
        "document.*"
    )


def cut_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """All rows of ``docs``, with each hit word and the separators after it cut from ``text``."""
    text = F.col("document.text")
    spans = F.col("spans")

    def is_clean(_: Column, place: Column) -> Column:
        return ~F.exists(
            spans, lambda span: (span["start"] <= place) & (place < span["end"])
        )

    pieces = F.regexp_extract_all(text, F.lit(f"{_WORD_PATTERN}[{_SEPARATORS}]*"), 0)
    lead = F.regexp_extract(text, f"^[{_SEPARATORS}]*", 0)
    rest = F.concat(lead, F.array_join(F.filter(pieces, is_clean), ""))
    cut = F.col("document").withField(
        "text", F.when(F.size(spans) > 0, rest).otherwise(text)
    )
    found = find_contamination(docs, benchmark, window_words)
    return found.select(cut.alias("document")).select("document.*")


def _document_key() -> Column:
    """Tells documents apart even where ids repeat or are null."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")


def _is_contaminated(min_percent: int) -> Column:
    return 100 * F.col("n_hit") >= min_percent * F.col("n_words")


def _extract_words() -> Column:
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lower, F.lit(_WORD_PATTERN), 0).alias("words")


def _explode_window_starts(width: Column | int) -> Column:
    """One row for each place in ``words`` at which ``width`` words are left."""
    last = F.size("words") - width
    return F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))).alias("start")


def _prefix_hash(words: str, start: Column, width: int) -> Column:
    return F.xxhash64(*(F.get(words, start + step) for step in range(width))).alias(
        "opening"
    )


def _find_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, width: int, hashes_per_scan: int
) -> DataFrame:
    """``key, n_words, item_ids, spans, n_hit`` of the documents that hold any window."""
    items = benchmark.select("item_id", _extract_words()).filter(F.size("words") > 0)
    windows, totals = checkpoint_with_metrics(
        items.select(
            "item_id",
            "words",
            _explode_window_starts(F.least(F.size("words"), F.lit(width))),
        )
        .groupBy(F.slice("words", F.col("start") + 1, width).alias("window"))
        .agg(F.collect_set("item_id").alias("item_ids")),
        count=F.count("*"),
        shortest=F.min(F.size("window")),
    )
    scans = max(1, math.ceil(totals["count"] / hashes_per_scan))
    opening_words = min(totals["shortest"] or 1, _MAX_PREFIX_WORDS)
    parts = (
        windows.filter(F.pmod(F.hash("window"), scans) == scan) for scan in range(scans)
    )
    probable = reduce(
        DataFrame.union,
        (materialize(_find_matching_windows(docs, p, opening_words)) for p in parts),
    )

    occurrence = F.struct("start", (F.col("start") + F.size("window")).alias("end"))
    lengths = F.transform("spans", lambda span: span["end"] - span["start"])
    return (
        probable.join(windows, "window")
        .groupBy("key", "n_words")
        .agg(
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
                "item_ids"
            ),
            F.collect_set(occurrence).alias("found"),
        )
        .withColumns(
            {"starts": F.sort_array("found.start"), "ends": F.sort_array("found.end")}
        )
        .select(
            "key",
            "n_words",
            "item_ids",
            _merge_intervals(F.col("starts"), F.col("ends")),
        )
        .withColumn(
            "n_hit", F.aggregate(lengths, F.lit(0), lambda a, b: a + b).cast("long")
        )
    )


def _find_matching_windows(
    docs: DataFrame, windows: DataFrame, opening_words: int
) -> DataFrame:
    """The document windows whose hash one of ``windows`` has.

    The first few words say which lengths can match at a place, and nearly always none can. So
    the cost per word is one short hash and one probe, however many lengths the items have.
    """
    openings = windows.select(
        _prefix_hash("window", F.lit(0), opening_words),
        F.size("window").alias("length"),
    )
    hashes = windows.select(F.xxhash64("window").alias("hash"))
    return (
        docs.select(_document_key(), _extract_words())
        .select("key", "words", _explode_window_starts(opening_words))
        .withColumn("opening", _prefix_hash("words", F.col("start"), opening_words))
        .join(F.broadcast(openings.distinct()), "opening")
        .withColumn("window", F.slice("words", F.col("start") + 1, F.col("length")))
        .join(F.broadcast(hashes), F.xxhash64("window") == F.col("hash"), "semi")
        .select("key", F.size("words").cast("long").alias("n_words"), "start", "window")
    )


def _merge_intervals(starts: Column, ends: Column) -> Column:
    """The union of intervals, given their sorted starts and their sorted ends."""
    opens = F.filter(
        starts, lambda at, i: F.coalesce(at > F.get(ends, i - 1), F.lit(True))
    )
    closes = F.filter(
        ends, lambda at, i: F.coalesce(at < F.get(starts, i + 1), F.lit(True))
    )
    spans = F.zip_with(
        opens, closes, lambda a, b: F.struct(a.alias("start"), b.alias("end"))
    )
    return spans.alias("spans")
