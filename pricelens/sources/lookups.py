"""Non-paginated feed requests: a game's set list and a set's top cards."""

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.operators.joins import broadcast_if_small, lookup
from pricelens.sources.paging import TRANSIENT_ERROR_STATUSES, FetchResponse, safe_fetch
from pricelens.sources.partitioned import PartitionedTable
from pricelens.workspace import materialize

# Takes a DataFrame of distinct games and returns set-list responses: listing_id, game, status and body.
SetListSource = Callable[[DataFrame], DataFrame]
# Takes distinct set_slug rows, a sort order and a limit, and returns at most one (set_slug, status, body) row per set.
CardSource = Callable[[DataFrame, str, int], DataFrame]

PRICE_DESC_ORDER = "price desc"
CARD_RESPONSE_SCHEMA = "set_slug string, status int, body string"


def saved_set_lists(responses: DataFrame) -> SetListSource:
    """Create a set-list source that returns all saved responses for the requested games."""
    return lambda games: lookup(
        responses, broadcast_if_small(games), ["game"], "left_semi"
    )


def live_set_lists(
    fetch: Callable[[str], FetchResponse], connections: int = 8
) -> SetListSource:
    """Create a set-list source that calls ``fetch(game)`` on the executors."""
    return lambda games: _fetch_responses(games, fetch, connections).withColumn(
        "listing_id", F.xxhash64("game")
    )


def live_card_source(
    fetch: Callable[[str, str, int], FetchResponse], connections: int = 8
) -> CardSource:
    """Create a card source that calls ``fetch(slug, order, limit)`` on the executors."""
    return lambda slugs, order, limit: _fetch_responses(
        slugs, fetch, connections, order, limit
    )


def _fetch_responses(
    keys_df: DataFrame,
    fetch: Callable[..., FetchResponse],
    connections: int,
    *fetch_args,
) -> DataFrame:
    (key_column,) = keys_df.columns

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for key in (key for batch in batches for key in batch[key_column]):
            if response := safe_fetch(fetch, key, *fetch_args):
                yield pd.DataFrame([(key, *response)])

    partitioned_keys = keys_df.repartition(connections, key_column)
    return partitioned_keys.mapInPandas(
        fetch_partition, f"{key_column} string, status int, body string"
    )


def fetch_with_cache(
    keys_df: DataFrame,
    source: Callable[[DataFrame], DataFrame],
    cache: PartitionedTable,
    retry: bool = False,
) -> DataFrame:
    """Return the responses for each distinct, non-null key in the single-column ``keys_df``.

    Only cache misses are fetched from ``source``, and responses are written to ``cache`` before being returned.
    With ``retry``, a cached response with a transient error is treated as a miss.
    """
    key_columns = keys_df.columns
    requested_keys = materialize(keys_df.dropna().distinct())
    cached = cache.read().where(
        ~(F.lit(retry) & F.col("status").isin(*TRANSIENT_ERROR_STATUSES))
    )
    missing_keys = (
        materialize(
            lookup(
                requested_keys, cached.select(*key_columns), key_columns, "left_anti"
            )
        )
        if cache.parts()
        else requested_keys
    )
    if not missing_keys.isEmpty():
        cache.put(cache.next_number(), source(missing_keys))
    return lookup(
        cache.read(), broadcast_if_small(requested_keys), key_columns, "left_semi"
    )
