"""Extract the main text of web pages using site style trees (Yi, Liu and Li, 2003).

The page outlines of each host are merged into one tree, stored as a table with one row per node. A
node's presentation importance is the entropy of its child layouts. Its content importance is one
minus the entropy of its texts' distribution across pages, since template text repeats on every
page. Low-importance branches are then pruned from each page.

Entropy alone cannot identify rotating ads or user comments as noise, and gives no signal for a
single-page host. Importance is therefore also penalized for link density and boilerplate markup.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aerowake.llm.frames import ScratchStorage, utf8
from aerowake.llm.importance import select_important_nodes
from aerowake.llm.page_outline import outline
from aerowake.llm.words import iter_text_chunks
from aerowake.operators.joins import lookup_join
from aerowake.workspace import materialize

THRESHOLD = 0.35
MIN_PAGES = 3

_HOST_PATTERN = re.compile(r"(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)")
_OUTLINE_SCHEMA = (
    "host string, nodes array<struct<node: long, parent: long, depth: int, label: string, "
    "style: long, furniture: boolean, main: boolean, prose: boolean>>, "
    "blocks array<struct<node: long, text: string, linked: int>>, voice long"
)


def extract_main_text(
    pages: DataFrame, threshold: float = THRESHOLD, min_pages: int = MIN_PAGES
) -> DataFrame:
    """Return ``page_id, url, text`` per page, pruning branches with importance below ``threshold``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with a single space. Each page is parsed once. Pages with the same nodes share one pruning
    result, and a host's pages are never grouped into a single task.

    Null or empty HTML and boilerplate-only pages produce empty text. Pages without a URL are treated
    as one host. Duplicate pages count once in the tree, so their content is not mistaken for a
    template. Duplicate rows and rows with a null ID are preserved.
    """
    outlines = ScratchStorage(pages.sparkSession, "style-tree").store(
        "outlines", parse_page_outlines(pages)
    )
    tree = materialize(build_site_style_tree(outlines, min_pages).drop("host"))
    layout_hash = F.xxhash64(
        "nodes.node", F.sort_array(F.array_distinct("blocks.node"))
    )
    outlines = outlines.withColumn("layout", layout_hash)

    main_blocks = F.filter(
        "blocks", lambda block: F.array_contains("important", block["node"])
    )
    joined = lookup_join(
        outlines.drop("nodes"),
        _find_important_nodes(outlines, tree, threshold),
        ["layout"],
    )
    return joined.select(
        "page_id", "url", F.array_join(main_blocks["text"], " ").alias("text")
    )


def parse_page_outlines(pages: DataFrame) -> DataFrame:
    """Parse each page into ``page_id, url, host, nodes, blocks, voice``."""
    schema = StructType.fromDDL(
        f"{pages.select('page_id', 'url').schema.toDDL()}, {_OUTLINE_SCHEMA}"
    )
    arrow_schema = to_arrow_schema(schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, html_docs in iter_text_chunks(batches):
            hosts = [
                _HOST_PATTERN.match((url or "").strip().lower())[1]
                for url in chunk["url"].to_pylist()
            ]
            html_docs = (html.decode(errors="replace") for html in html_docs)
            columns = [
                chunk["page_id"],
                chunk["url"],
                hosts,
                *zip(*map(outline, hosts, html_docs)),
            ]
            yield pa.record_batch(columns, arrow_schema)

    return pages.select("page_id", "url", utf8("html").alias("text")).mapInArrow(
        parse_batches, schema
    )


def build_site_style_tree(outlines: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """Build each host's style tree, with ``presentation`` and ``content`` importance per node.

    A node is penalized for repetition only if it appears on at least ``min_pages`` distinct pages.
    """
    attribute_cols = ["host", "parent", "depth", "label", "furniture", "main", "prose"]
    style_counts = (
        outlines.select("host", "voice", F.inline("nodes"))
        .groupBy("node", *attribute_cols, "voice")
        .agg(F.min("style").alias("style"))
        .groupBy("node", *attribute_cols, "style")
        .agg(F.count("*").alias("shown"))
    )
    text_counts = (
        outlines.select("voice", F.inline("blocks"))
        .groupBy("node", F.xxhash64("text").alias("saying"), "voice")
        .agg(F.max(F.length("text")).alias("chars"), F.max("linked").alias("linked"))
        .groupBy("node", "saying")
        .agg(
            F.count("*").alias("said"),
            *(F.sum(n).alias(n) for n in ("chars", "linked")),
        )
    )
    max_entropy = F.when(F.col("pages") >= max(min_pages, 2), F.log("pages"))
    novelty = 1 - F.zeroifnull(F.col("text_spread") / max_entropy)
    return (
        style_counts.unionByName(text_counts, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            *(F.max(name).alias(name) for name in attribute_cols),
            F.sum("shown").alias("pages"),
            F.count("shown").alias("styles"),
            _weighted_mean_log("shown", weight="shown").alias("style_spread"),
            F.sum("chars").alias("chars"),
            (1 - F.sum("linked") / F.sum("chars")).alias("unlinked"),
            _weighted_mean_log("said", weight="chars").alias("text_spread"),
        )
        .fillna({"chars": 0, "unlinked": 1.0})
        .withColumn(
            "presentation", F.zeroifnull(1 - F.col("style_spread") / max_entropy)
        )
        .withColumn("content", novelty * F.col("unlinked"))
        .drop("style_spread", "text_spread")
    )


def _weighted_mean_log(col_name: str, weight: str) -> Column:
    return F.sum(F.col(weight) * F.log(col_name)) / F.sum(weight)


def _find_important_nodes(
    outlines: DataFrame, tree: DataFrame, threshold: float
) -> DataFrame:
    """Find the ``important`` nodes of each ``layout``. Each group holds at most one page's nodes."""

    def select_nodes(layouts: pa.Array) -> pa.Array:
        important_nodes = [
            select_important_nodes(nodes.as_py(), threshold) for nodes in layouts
        ]
        return pa.array(important_nodes, pa.list_(pa.int64()))

    layout_nodes = (
        outlines.select(
            "layout", F.array_distinct("blocks.node").alias("speakers"), "nodes.node"
        )
        .withColumn("node", F.explode("node"))
        .select(
            "layout",
            "node",
            F.array_contains("speakers", F.col("node")).alias("speaks"),
        )
        .distinct()
        .join(tree, "node")
        .groupBy("layout")
        .agg(F.collect_list(F.struct("speaks", *tree.columns)).alias("nodes"))
    )
    return layout_nodes.select(
        "layout", F.arrow_udf(select_nodes, "array<long>")("nodes").alias("important")
    )
