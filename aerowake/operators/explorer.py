"""Dashboard explorer queries: find the latest flights whose country matches a user's search.

A search is a case-insensitive, unanchored Python regular expression. An empty search matches
every record, including those with a null country; an invalid pattern matches none.
Patterns are evaluated against distinct country names rather than individual records. Catastrophic
backtracking fails the job with an error naming the pattern, instead of hanging or silently
returning no matches.
"""

import re
import signal
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowake.operators.joins import lookup_join
from aerowake.operators.ordering import get_top_n, get_top_n_per_key
from aerowake.workspace import materialize_with_size

EXPLORER_ROW_LIMIT = 50

# Approximate number of searches, and of country names, handled by one matching task.
TEXTS_PER_BLOCK = 2000

# CPU time limit for one search over a block of names. Typical searches take a thousandth of this.
SEARCH_TIMEOUT_SECONDS = 2.0

_MATCH_SCHEMA = pa.schema(
    [("search_text", pa.string()), ("matched_country", pa.string())]
)


def search_flights_batch(
    flights: DataFrame,
    searches: DataFrame,
    order: Sequence[str],
    limit: int = EXPLORER_ROW_LIMIT,
    literal: bool = False,
) -> DataFrame:
    """Return the top ``limit`` matches per distinct ``search_text``, by descending ``order``.

    A search's latest flights must be among the latest of each country it matches, so only those
    are joined. If ``literal`` is true, searches are plain text instead of regular expressions.
    """
    newest_first = [F.desc(name) for name in order]
    pruned_flights = _prune_top_k_candidates(flights, order, limit)
    candidates = materialize_with_size(
        get_top_n_per_key(pruned_flights, ["origin_country"], newest_first, limit)
    )
    distinct_searches = materialize_with_size(
        searches.select(
            F.coalesce("search_text", F.lit("")).alias("search_text")
        ).distinct()
    )
    countries = candidates.frame.filter(F.col("place") == 1).select("origin_country")
    num_text_blocks, num_name_blocks = (
        1 + side.rows // TEXTS_PER_BLOCK for side in (distinct_searches, candidates)
    )

    def match_block(search_block: pa.Table, country_block: pa.Table) -> pa.Table:
        country_names = country_block["origin_country"].to_pylist()
        matched_pairs = [
            {"search_text": text, "matched_country": name}
            for text in search_block["search_text"].to_pylist()
            for name in match_country_names(
                re.escape(text) if literal else text, country_names
            )
        ]
        return pa.Table.from_pylist(matched_pairs, _MATCH_SCHEMA)

    block_keys = ("text_block", "name_block")
    left = distinct_searches.frame.select(
        "*",
        _hash_block_id("search_text", num_text_blocks),
        _explode_block_ids(num_name_blocks),
    )
    right = countries.select(
        "*",
        _explode_block_ids(num_text_blocks),
        _hash_block_id("origin_country", num_name_blocks),
    )
    matches = (
        left.toDF("search_text", *block_keys)
        .groupBy(*block_keys)
        .cogroup(right.toDF("origin_country", *block_keys).groupBy(*block_keys))
        .applyInArrow(match_block, "search_text string, matched_country string")
    )
    same_country = F.col("matched_country").eqNullSafe(F.col("origin_country"))
    matched_flights = matches.join(candidates.frame, same_country)
    latest_flights = get_top_n_per_key(
        matched_flights, ["search_text"], newest_first, limit
    )
    return latest_flights.select("search_text", "place", *flights.columns)


def search_flights(
    flights: DataFrame,
    search: str,
    order: Sequence[str],
    limit: int = EXPLORER_ROW_LIMIT,
) -> DataFrame:
    """Run one search as a filter and top-k, with the same results as ``search_flights_batch``."""

    @F.arrow_udf("boolean")
    def matches_search(countries: pa.Array) -> pa.Array:
        matched_names = match_country_names(search, countries.unique().to_pylist())
        return pc.is_in(countries, pa.array(matched_names, countries.type))

    matched_flights = (
        flights.filter(matches_search("origin_country")) if search else flights
    )
    latest_flights = get_top_n(matched_flights, [F.desc(name) for name in order], limit)
    return latest_flights.select(
        F.lit(search).alias("search_text"), "place", *flights.columns
    )


def match_country_names(search: str, names: Iterable[str | None]) -> list[str | None]:
    """Return the country names that match ``search``.

    Must run on the process's main thread because the timeout uses a signal handler.
    """
    if not search:
        return list(names)
    try:
        pattern = re.compile(search, re.IGNORECASE)
    except (re.error, OverflowError, RecursionError, ValueError):
        return []

    def raise_timeout(*_: object) -> None:
        raise TimeoutError(
            f"the search {search!r} takes over {SEARCH_TIMEOUT_SECONDS} seconds"
        )

    previous_handler = signal.signal(signal.SIGVTALRM, raise_timeout)
    signal.setitimer(signal.ITIMER_VIRTUAL, SEARCH_TIMEOUT_SECONDS)
    try:
        return [name for name in names if name is not None and pattern.search(name)]
    finally:
        signal.setitimer(signal.ITIMER_VIRTUAL, 0)
        signal.signal(signal.SIGVTALRM, previous_handler)


def _prune_top_k_candidates(
    flights: DataFrame, order: Sequence[str], limit: int
) -> DataFrame:
    """Reduce the sort input by dropping flights that can't be in their country's latest ``limit``.

    Each country's flights are hashed into ``limit`` buckets. A flight older than the latest in
    every bucket has at least ``limit`` newer ones, so it is safe to drop.
    """
    timestamp = F.col(order[0])
    bucket = F.pmod(F.hash(*order), F.lit(limit))
    cutoffs = (
        flights.groupBy("origin_country", bucket)
        .agg(F.max(timestamp).alias("newest"))
        .groupBy("origin_country")
        .agg(F.when(F.count("newest") == limit, F.min("newest")).alias("bar"))
    )
    meets_cutoff = F.col("bar").isNull() | (timestamp >= F.col("bar"))
    return (
        lookup_join(flights, cutoffs, ["origin_country"])
        .filter(meets_cutoff)
        .drop("bar")
    )


def _hash_block_id(text: str, num_blocks: int) -> Column:
    return F.pmod(F.hash(text), F.lit(num_blocks))


def _explode_block_ids(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
