"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PAGES_SCHEMA = "page_id long, url string, html string"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
BENCHMARK_SCHEMA = "item_id long, text string"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *"size shard slot item order key document kept score scores words digest position".split(),
    *"quality count n_words layout original a.b".split(),
)


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence] = ()) -> DataFrame:
    """Create a DataFrame with three partitions, filling omitted trailing columns with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), schema
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add any missing ``CONFLICTING_COLUMNS`` to test for column name collisions."""
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence] = ()) -> DataFrame:
    """Create a documents DataFrame that also includes ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows))


def random_text(seed: int, num_words: int, alphabet: str = "etaoinshrdlu") -> str:
    """Generate ``num_words`` space-separated random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def tokenize(
    text: str | None, pattern: str = r"[^ \t-\r]+", lower: bool = True
) -> list[str]:
    """Split text into words, lowercasing ASCII letters by default."""
    text = text or ""
    return re.findall(pattern, text.encode().lower().decode() if lower else text)


def normalize_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as a sorted list of tuples for order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)


EDGE_CASE_DOCUMENTS = [
    (900, None, None, None, None),
    (901, "", "en", "a", 0),
    (902, " \t\r\n\x0b\x0c", "en", None, 6),
    (903, "One", None, "a", -3),
    (904, "ONE\n", "en", "b", 4),
    (
        905,
        "Ünï cödé 漢字 😀 #1 <b>\nsame line\n\nsame line\nsame line\r\n \n ",
        "de",
        "b",
        50,
    ),
    (906, "a row that stands twice in the table", "en", "a", 36),
    (906, "a row that stands twice in the table", "en", "a", 36),
    (907, "one id with a first text", "en", "a", 24),
    (907, "and the same id with another", "en", "b", 28),
    (None, "a text that has lost its id", "en", "a", 27),
    (None, "a text that has lost its id", "en", "a", 27),
    (-908, random_text(908, 250_000), "en", "b", 1_500_000),
    (909, f"{'x' * 70_000}a {'x' * 70_000}b {'x' * 70_000}a", "en", "a", None),
    (910, "12345 67890 !!!", "fr", "é", 15),
]
