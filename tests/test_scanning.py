from collections import Counter

import pytest

from pricelens.operators import scans
from pricelens.sources import feed
from pricelens.sources.paging import PageArchive, live_page_source, replay_page_source
from tests.builders import (
    Stop,
    at,
    collect_multiset,
    body,
    collect_by_key,
    card,
    make_scan_rows,
    stop,
)

# Synthetic response bodies, some deliberately malformed, mapped to the expected (fault, card count).
BODIES = {
    "{}": (None, 0),
    '{"data": null, "meta": {"name": 5}}': (None, 0),
    '{"data": [{"name": "a", "variants": [null, {"name": 1}], "extra": 1}]}': (None, 1),
    None: ("no_body", None),
    "": ("malformed_body", None),
    "null": ("malformed_body", None),
    "[]": ("malformed_body", None),
    "<html></html>": ("malformed_body", None),
    '{"data": []} trailing': ("malformed_body", None),
    '{"data": []}, {}': ("malformed_body", None),
    '{"data":[]}]}<html>': ("malformed_body", None),
    '{"data":[{"id":"x","name":"X","variants":[]}]}]}': ("malformed_body", None),
    '{"data":[]}],"more":[{}': ("malformed_body", None),
    '{}],"answers":[{},{"data":[]}': ("malformed_body", None),
    "{'data': []}": ("malformed_body", None),
    '{"data": {}}': ("malformed_body", None),
    '{"data": [{"name": "a", "variants": []}': ("malformed_body", None),
    '{"data": [{"name": 5, "variants": []}]}': ("malformed_body", None),
    '{"data": [{"name": "a", "variants": [{"printing": ["x"]}]}]}': (
        "malformed_body",
        None,
    ),
    '{"data": [{"name": "a", "variants": [{"price": "3"}]}]}': ("malformed_body", None),
    '{"data": [{"name": "a"}]}': ("incomplete_card", None),
    '{"data": [{"name": null, "variants": []}]}': ("incomplete_card", None),
    '{"data": [null]}': ("incomplete_card", None),
}


def test_parse_card_pages_classifies_faults(table):
    pages_df = table(
        "card_pages",
        [(1, "s", 0, at(0), 200, text) for text in BODIES]
        + [(1, "s", 0, at(0), 429, "{ }")],
    )
    actual = collect_by_key(feed.parse_card_pages(pages_df), "body", "fault", "n_cards")
    assert actual == {**BODIES, "{ }": ("error_status", None)}


def test_request_resolves_to_first_matching_set(table):
    responses = [
        (
            2,
            "g",
            200,
            body({"id": "later", "name": "Élan"}, {"id": "second", "name": "Void"}),
        ),
        (
            1,
            "g",
            200,
            body(None, {"id": "first", "name": "ÉLAN"}, {"id": "", "name": "Void"}),
        ),
        (0, "g", 503, body({"id": "error", "name": "Élan"})),
        (3, "g", 200, "{}"),
        (-1, "g", 200, body({"id": "trailing", "name": "Élan"}) + "]}"),
    ]
    requests = [
        (1, "g", "élan"),
        (2, "G", "élan"),
        (3, "g", "élan "),
        (4, "g", "void"),
        (5, "g", None),
    ]
    sets_df = feed.explode_set_lists(table("set_listings", responses))
    resolved_df = scans.resolve_requests(table("scan_requests", requests), sets_df)
    assert collect_by_key(resolved_df, "request_id", "set_slug") == {
        1: "first",
        2: None,
        3: None,
        4: None,
        5: None,
    }
    invalid_df = feed.unusable_set_lists(table("set_listings", responses))
    assert collect_by_key(invalid_df, "listing_id", "fault") == {
        0: "error_status",
        3: "no_data",
        -1: "malformed_body",
    }


def test_scan_status(table, as_if_large):
    one_card = [card("a", 1)]
    two_cards = [card("a", 1), card("b", 2)]
    pages = [
        *make_scan_rows(1, "s", one_card, two_cards, [], two_cards) * 2,
        *make_scan_rows(2, "s", two_cards, "cut {", []),
        *make_scan_rows(3, "s", one_card, None, []),
        *make_scan_rows(4, "s", None, one_card),
        *make_scan_rows(5, "s", []),
        *make_scan_rows(7, "s", one_card, '{"data":[]}]}<html>'),
        *[
            (6, "s", offset, at(0), 200, body(*one_card))
            for offset in (-10, 5, 2147483640)
        ],
    ]
    status_df = scans.scan_status(feed.parse_card_pages(table("card_pages", pages)))
    assert collect_by_key(
        status_df, "scan_id", "outcome", "stop_offset", "n_pages", "n_cards"
    ) == {
        1: ("complete", 20, 2, 3),
        2: ("failed", 10, 1, 2),
        3: ("unfinished", 10, 1, 1),
        4: ("unfinished", 0, 0, 0),
        5: ("complete", 0, 0, 0),
        6: ("unfinished", 0, 0, 0),
        7: ("failed", 10, 1, 1),
    }


def test_empty_rescan_marks_all_cards_removed(table):
    pages = [
        *make_scan_rows(1, "s", [card("a", 1)], []),
        *make_scan_rows(2, "s", []),
        *make_scan_rows(3, "once", [card("b", 1)], []),
    ]
    assert collect_multiset(scans.diff_latest_scans(table("card_pages", pages))) == {
        ("s", "a", "removed", 1.0, None): 1
    }


def test_fetch_stops_at_empty_page_and_skips_archived_pages(spark, table, tmp_path):
    request_log = tmp_path / "asked.txt"
    pages = {
        offset: body(*[card("a", 1)] * count)
        for offset, count in {0: 10, 10: 3, 20: 10, 30: 0}.items()
    }

    def fetch(slug, offset, limit):
        with request_log.open("a") as log_file:
            log_file.write(f"{slug}:{offset}\n")
        if slug == "broken" and offset:
            raise ConnectionError
        return None if slug == "silent" else (200, pages[offset])

    source = live_page_source(fetch, connections=2, pages_per_wave=2)
    scans_df = table(
        "scan_id bigint, set_slug string", [(1, "long"), (2, "broken"), (3, "silent")]
    )
    archive = PageArchive(spark, str(tmp_path / "pages"))
    batch_sources = iter([source, stop])
    with pytest.raises(Stop):
        archive.fetch(scans_df, lambda *args: next(batch_sources)(*args))
    assert set(
        collect_multiset(
            archive.fetch(scans_df, source),
            "set_slug",
            "page_offset",
            "result",
            "n_cards",
        )
    ) == {
        ("long", 0, "cards", 10),
        ("long", 10, "cards", 3),
        ("long", 20, "cards", 10),
        ("long", 30, "empty", 0),
        ("broken", 0, "cards", 10),
        ("broken", 10, "bad", None),
        ("silent", 0, "unanswered", None),
    }
    archived_requests = [
        "long:0",
        "long:10",
        "long:20",
        "long:30",
        "broken:0",
        "broken:10",
    ]
    assert Counter(request_log.read_text().split()) == {
        **dict.fromkeys(archived_requests, 1),
        "silent:0": 2,
    }
    assert archive.pages().count() == len(archived_requests)


def test_feed_replay_resumes_from_first_missing_page(spark, table, tmp_path):
    pages_df = table(
        "card_pages",
        make_scan_rows(1, "s", [card("a", 1)], [card("b", 1)], [], [card("late", 1)]),
    )
    archive = PageArchive(spark, str(tmp_path))
    first_fetch_df = archive.fetch(
        pages_df, replay_page_source(pages_df.filter("page_offset != 10"))
    )
    assert collect_by_key(first_fetch_df, "page_offset", "result") == {
        0: "cards",
        10: "unanswered",
    }
    assert collect_by_key(
        archive.fetch(pages_df, replay_page_source(pages_df)), "page_offset", "n_cards"
    ) == {0: 1, 10: 1, 20: 0}
    assert collect_multiset(archive.pages()) == collect_multiset(
        pages_df.filter("page_offset <= 20")
    )
