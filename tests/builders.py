"""Builders for fake feed responses, and shared test helpers."""

import json
from collections import Counter
from datetime import datetime, timedelta, timezone

START_TIME = datetime(2025, 3, 1, tzinfo=timezone.utc)


def at(minutes):
    return START_TIME + timedelta(minutes=minutes)


def card(name, *prices, rarity="Rare"):
    variants = [
        {"price": price, "printing": f"run {i}", "condition": f"grade {i}"}
        for i, price in enumerate(prices)
    ]
    return {"name": name, "rarity": rarity, "variants": variants}


def body(*entries):
    return json.dumps({"data": list(entries)})


def make_scan_rows(scan_id, slug, *pages):
    """Build the rows of a scan fetched in hour ``scan_id``. A page is a list of cards, a raw body, or None if missing."""
    return [
        (
            scan_id,
            slug,
            10 * i,
            at(60 * scan_id + i),
            200,
            page if isinstance(page, str) else body(*page),
        )
        for i, page in enumerate(pages)
        if page is not None
    ]


def collect_multiset(df, *columns):
    """Collect the rows of a DataFrame as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def collect_by_key(df, key, *columns):
    """Collect a dict that maps a unique key to one column's value, or to a tuple for multiple columns."""
    rows = df.select(key, *columns).collect()
    result = {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
    assert len(result) == len(rows)
    return result


def get_file_mtimes(folder):
    """Return the modification time of every file under a folder, keyed by path."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def area_under_roc(labels, scores):
    """Compute ROC AUC by brute force, as the fraction of correctly ranked positive-negative pairs."""
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return ((score_diffs > 0).sum() + (score_diffs == 0).sum() / 2) / score_diffs.size


class Stop(Exception):
    """Simulates a job being killed."""


def stop(*_, **__):
    raise Stop
