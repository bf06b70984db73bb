"""Paginate many sets in parallel from any page source, persisting raw responses so that scans can resume."""

import json
import time
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators.joins import broadcast_if_small, lookup
from pricelens.operators.ordering import top_per_group
from pricelens.operators.scans import (
    PAGE_SIZE,
    SCAN_KEY,
    build_page_slots,
    scan_status,
    find_scan_stops,
    get_visited_slots,
)
from pricelens.sources.feed import FIRST_ERROR_STATUS, PAGE_KEY, parse_card_pages
from pricelens.sources.partitioned import PartitionedTable
from pricelens.sources.tables import SCHEMAS
from pricelens.workspace import materialize, spread


class Patience(NamedTuple):
    """Maximum attempts per offset (``asks``) and the delay in seconds after a transient error (``wait``)."""

    asks: int = 3
    wait: float = 1.0


# Maps cursors (scan_id, set_slug, page_offset, attempt) to responses. For each cursor, it requests that offset starting
# at the given attempt, then subsequent offsets starting at attempt 1. It retries only transient errors, up to the retry
# policy's limit, and stops at the first offset without cards. Every request produces a row, with null fetched_at,
# status and body if there was no response.
PageSource = Callable[[DataFrame, Patience], DataFrame]
# An HTTP status and body, or None if there was no response.
FetchResponse = tuple[int, str | None] | None
# Takes a slug, an offset and a page size.
PageFetcher = Callable[[str, int, int], FetchResponse]

RESPONSE_KEY = [*PAGE_KEY, "attempt"]
# Retryable HTTP statuses: request timeout, rate limiting and server errors.
TRANSIENT_ERROR_STATUSES = (408, 429, *range(500, 600))
# The status recorded when the caller's fetch function raises. Treated as a transient error.
FETCH_FAILED_STATUS = 599


def safe_fetch(fetch: Callable[..., FetchResponse], *args) -> FetchResponse:
    """Call ``fetch``, converting an exception into an error response so that only this request fails."""
    try:
        return fetch(*args)
    except Exception as error:
        return FETCH_FAILED_STATUS, type(error).__name__


def replay_page_source(responses: DataFrame, page_size: int = PAGE_SIZE) -> PageSource:
    """Build a page source that replays saved responses. A missing ``attempt`` column defaults to 1."""
    if "attempt" not in responses.columns:
        responses = responses.withColumn("attempt", F.lit(1))

    def replay_pages(cursors: DataFrame, retry_policy: Patience) -> DataFrame:
        start_cursors = broadcast_if_small(
            cursors.selectExpr(*SCAN_KEY, "struct(page_offset, attempt) AS _start")
        )
        remaining = lookup(spread(responses), start_cursors, SCAN_KEY, "inner").where(
            "struct(page_offset, attempt) >= _start"
        )
        first_attempt = F.expr(
            "if(page_offset = _start.page_offset, _start.attempt, 1)"
        )
        max_attempts = F.lit(retry_policy.asks)
        offsets = (
            parse_card_pages(
                remaining.where(F.col("attempt").between(1, retry_policy.asks))
            )
            .groupBy(*PAGE_KEY, first_attempt.alias("first"))
            .agg(
                F.collect_set(
                    F.when(
                        F.col("status").isin(*TRANSIENT_ERROR_STATUSES),
                        F.col("attempt"),
                    )
                ).alias("passing"),
                F.collect_set(F.struct("attempt", "fetched_at", "n_cards")).alias(
                    "replies"
                ),
            )
            .withColumn(
                "last",
                F.least(
                    F.array_min(
                        F.array_except(F.sequence("first", max_attempts), "passing")
                    ),
                    max_attempts,
                ),
            )
            .withColumn(
                "reply",
                F.expr("array_max(filter(replies, reply -> reply.attempt <= last))"),
            )
        )
        offsets = materialize(
            offsets.select(*PAGE_KEY, "last", "reply.fetched_at", "reply.n_cards")
        )
        visited = get_visited_slots(
            build_page_slots(offsets, page_size, cursors)
        ).select(*PAGE_KEY)
        visited = lookup(visited, start_cursors, SCAN_KEY).join(
            offsets, PAGE_KEY, "left"
        )
        requests = visited.select(
            *PAGE_KEY,
            F.explode(
                F.sequence(first_attempt, F.coalesce("last", first_attempt))
            ).alias("attempt"),
        )
        # Force a sort-merge join: bodies compress so well that their on-disk size could trigger a broadcast.
        return requests.join(
            responses.dropDuplicates(RESPONSE_KEY).hint("merge"), RESPONSE_KEY, "left"
        )

    return replay_pages


def _has_cards(status: int, body: str | None) -> bool:
    """Return whether a task should request the next page. Spark validates the stored responses afterwards."""
    try:
        cards = json.loads(body)["data"]
        all_valid = all(
            card["name"] is not None and card["variants"] is not None for card in cards
        )
    except (ValueError, TypeError, KeyError):
        return False
    return status < FIRST_ERROR_STATUS and all_valid and len(cards) > 0


def live_page_source(
    fetch: PageFetcher,
    connections: int = 8,
    pages_per_wave: int = 100,
    page_size: int = PAGE_SIZE,
) -> PageSource:
    """Build a page source that calls ``fetch`` on the executors, for ``connections`` sets at a time.

    A set's pages are requested sequentially, since only a response shows whether to continue. A large set
    pauses after ``pages_per_wave`` pages, so its progress is persisted and a failed task repeats little work.
    """

    def paginate(
        retry_policy: Patience,
        scan_id: int,
        slug: str,
        start_offset: int,
        first_attempt: int,
    ) -> Iterator[tuple]:
        for offset in range(
            start_offset, start_offset + pages_per_wave * page_size, page_size
        ):
            for attempt in range(
                first_attempt if offset == start_offset else 1, retry_policy.asks + 1
            ):
                if (response := safe_fetch(fetch, slug, offset, page_size)) is None:
                    yield scan_id, slug, offset, attempt, None, None, None
                    return
                yield scan_id, slug, offset, attempt, datetime.now(
                    timezone.utc
                ), *response
                if (
                    response[0] not in TRANSIENT_ERROR_STATUSES
                    or attempt == retry_policy.asks
                ):
                    break
                time.sleep(retry_policy.wait)
            if not _has_cards(*response):
                return

    def fetch_pages(cursors: DataFrame, retry_policy: Patience) -> DataFrame:
        def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for cursor in batch.itertuples(index=False):
                    yield pd.DataFrame(paginate(retry_policy, *cursor))

        partitioned_cursors = cursors.select(*RESPONSE_KEY).repartition(
            connections, *SCAN_KEY
        )
        return partitioned_cursors.mapInPandas(fetch_partition, SCHEMAS["page_retries"])

    return fetch_pages


class PageArchive:
    """Raw feed responses stored in ``<folder>/pages``. A scan's initial request is attempt 0; retries start at 1.

    Each fetch wave is one Parquet partition, which Spark commits atomically. An interrupted wave leaves no partition.
    """

    def __init__(self, spark: SparkSession, folder: str, page_size: int = PAGE_SIZE):
        self.table = PartitionedTable(
            spark, folder, "pages", f"{SCHEMAS['page_retries']}, n_cards int", "wave"
        )
        self.page_size = page_size

    def pages(self) -> DataFrame:
        """Return the latest response for each offset, using the ``card_pages`` schema."""
        return (
            _get_latest_responses(self.table.read())
            .where("fetched_at IS NOT NULL")
            .drop("attempt", "n_cards")
        )

    def status(self, scans: DataFrame) -> DataFrame:
        """Return the ``scan_status`` of the ``scans`` found in the archive, with their retry count as ``n_asks``."""
        archived = self._of(scans)
        retry_counts = archived.groupBy(*SCAN_KEY).agg(
            F.expr("count_if(attempt > 0) AS n_asks")
        )
        return scan_status(_get_latest_responses(archived), self.page_size).join(
            retry_counts, SCAN_KEY
        )

    def adopt(self, pages: DataFrame) -> None:
        """Import pages from external scans, skipping scans that are already archived."""
        self._store(
            lookup(pages, self.table.read().select(*SCAN_KEY), SCAN_KEY, "left_anti"),
            are_retries=False,
        )

    def fetch(
        self, scans: DataFrame, source: PageSource, first_offset: int = 0
    ) -> DataFrame:
        """Paginate each of ``scans`` until a page is empty, is invalid or gets no response.

        Scans resume from their archived progress, so a stored page is never fetched again.
        Returns the ``result`` and ``n_cards`` of every offset that the scans have requested.
        """
        if first_offset < 0 or first_offset % self.page_size:
            raise ValueError(
                f"Pages start at multiples of {self.page_size}, not at {first_offset}."
            )
        cursors = start_cursors = materialize(
            scans.select(*SCAN_KEY, F.lit(first_offset).alias("page_offset")).distinct()
        )
        if self.table.parts():
            unfinished = find_scan_stops(self._slots(start_cursors)).where(
                "outcome = 'unfinished'"
            )
            cursors = unfinished.selectExpr(*SCAN_KEY, "stop_offset AS page_offset")
        self._page_on(
            cursors.withColumn("attempt", F.lit(1)),
            source,
            Patience(asks=1),
            are_retries=False,
        )
        return get_visited_slots(self._slots(start_cursors)).select(
            *PAGE_KEY, "result", "n_cards"
        )

    def retry(
        self, scans: DataFrame, source: PageSource, retry_policy: Patience = Patience()
    ) -> None:
        """Retry the ``scans`` that failed with a transient error, resuming from the failed offset.

        Archived retries count toward the attempt limit, so a repeated call only resumes unless the limit is raised.
        """
        archived = self._of(scans).drop("body")
        incomplete = find_scan_stops(
            build_page_slots(_get_latest_responses(archived), self.page_size)
        ).where("outcome != 'complete'")
        retry_flags = archived.groupBy(*SCAN_KEY).agg(
            F.expr("max(attempt) > 0 AS retried")
        )
        last_attempts = archived.groupBy(*PAGE_KEY).agg(
            F.max(F.struct("attempt", "status")).alias("last")
        )
        stop_pages = incomplete.withColumnRenamed("stop_offset", "page_offset").join(
            retry_flags, SCAN_KEY
        )
        stop_pages = stop_pages.join(last_attempts, PAGE_KEY, "left")
        is_retryable = F.col("last.status").isin(*TRANSIENT_ERROR_STATUSES) & (
            F.col("last.attempt") < retry_policy.asks
        )
        pending = stop_pages.where(
            is_retryable
            | F.expr(f"retried AND last IS NULL AND {retry_policy.asks} > 0")
        )
        cursors = pending.selectExpr(
            *PAGE_KEY, "coalesce(last.attempt, 0) + 1 AS attempt"
        )
        self._page_on(materialize(cursors), source, retry_policy, are_retries=True)

    def _page_on(
        self,
        cursors: DataFrame,
        source: PageSource,
        retry_policy: Patience,
        are_retries: bool,
    ) -> None:
        while not cursors.isEmpty():
            responses = self._store(source(cursors, retry_policy), are_retries)
            last_request = F.max(F.struct("page_offset", "attempt", "n_cards")).alias(
                "last"
            )
            active_scans = (
                responses.groupBy(*SCAN_KEY).agg(last_request).where("last.n_cards > 0")
            )
            next_offset = f"last.page_offset + {self.page_size} AS page_offset"
            cursors = active_scans.selectExpr(*SCAN_KEY, next_offset, "1 AS attempt")

    def _store(self, responses: DataFrame, are_retries: bool) -> DataFrame:
        responses = (
            responses if are_retries else responses.withColumn("attempt", F.lit(0))
        )
        return self.table.put(self.table.next_number(), parse_card_pages(responses))

    def _of(self, scans: DataFrame) -> DataFrame:
        return lookup(self.table.read(), scans.select(*SCAN_KEY), SCAN_KEY, "left_semi")

    def _slots(self, start_cursors: DataFrame) -> DataFrame:
        return build_page_slots(
            _get_latest_responses(self._of(start_cursors)),
            self.page_size,
            start_cursors,
        )


def _get_latest_responses(attempts: DataFrame) -> DataFrame:
    """Return the latest response for each offset, or its latest attempt if none got a response."""
    return top_per_group(
        attempts, PAGE_KEY, [F.isnull("fetched_at"), F.desc("attempt")], 1, "_place"
    ).drop("_place")
