"""Test live jobs against a fake feed that logs every request."""

import time
from collections import Counter

import pytest

from pricelens.plans import live
from pricelens.sources.csv_tables import read_csv
from pricelens.sources.lookups import live_card_source, live_set_lists
from pricelens.sources.paging import Patience, live_page_source
from tests.builders import at, collect_multiset, body, collect_by_key, card, stop

ONE_CARD = (200, body(card("new", 1)))
CLOSING = (200, body())
BUSY = (503, None)


@pytest.fixture
def scripted(tmp_path):
    """Factory for fetch stubs that return each request's scripted responses in order, then None."""
    request_log = tmp_path / "asked.txt"
    request_log.touch()

    def make_fetch(responses):
        def fetch(*request):
            n_prior_calls = request_log.read_text().splitlines().count(str(request))
            with request_log.open("a") as log_file:
                log_file.write(f"{request}\n")
            response = [*responses.get(request, []), *[None] * (n_prior_calls + 1)][
                n_prior_calls
            ]
            if response is TimeoutError:
                raise response
            return response

        return fetch

    make_fetch.asked = lambda: Counter(request_log.read_text().splitlines())
    return make_fetch


def test_retry_delay_is_respected(table):
    cursors_df = table(
        "scan_id bigint, set_slug string, page_offset int, attempt int",
        [(1, "s", 0, 1)],
    )
    responses_df = live_page_source(lambda *_: (503, str(time.time())), 1)(
        cursors_df, Patience(2, wait=0.3)
    )
    first_time, second_time = (float(row.body) for row in responses_df.collect())
    assert second_time - first_time >= 0.3


def test_survey_makes_one_sorted_request_per_set(spark, table, tmp_path, scripted):
    responses = {
        ("g",): [
            (
                200,
                body(
                    *(
                        {"id": slug}
                        for slug in ("a", "a", "b", "bad", "silent", "", None)
                    )
                ),
            )
        ],
        ("h",): [(200, body({"id": "a"}))],
        ("a", "price desc", 2): [
            (200, body(card("a1", 1, 9), card("a2", None), card("beyond the limit", 0)))
        ],
        ("b", "price desc", 2): [(200, body(card("b1", 9), card("b2", 8)))],
        ("bad", "price desc", 2): [TimeoutError],
        ("silent", "price desc", 2): [None],
    }
    fetch = scripted(responses)
    games_df = table("game string", zip("ggh"))
    cards_df = live.fetch_top_cards_for_games(
        games_df,
        live_set_lists(fetch, 2),
        live_card_source(fetch, 2),
        str(tmp_path),
        limit=2,
    )
    assert set(
        collect_multiset(cards_df, "game", "name", "card_rank", "price", "game_rank")
    ) == {
        ("g", "a1", 1, 9, 1),
        ("g", "a2", 2, None, None),
        ("g", "b1", 1, 9, 2),
        ("g", "b2", 2, 8, None),
        ("h", "a1", 1, 9, 1),
        ("h", "a2", 2, None, None),
    }
    assert scripted.asked() == dict.fromkeys(map(str, responses), 1)
    failures = collect_by_key(
        read_csv(spark, f"{tmp_path}/unanswered_sets"), "set_slug", "fault"
    )
    assert failures == {"bad": "error_status", "silent": "no_answer"}
