"""Generate a full set of small synthetic tables containing the edge cases their schemas allow."""

import csv
import io
import json
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricelens.sources.tables import SCHEMAS
from tests.builders import at, body

NAMES = [
    None,
    "",
    "!",
    " ",
    "nan",
    "None",
    "Ash & Oak",
    "ash  oak",
    "\xa0ASH & OAK\t",
    "Iron-Gate",
    "IRONGATE",
    "Élan",
    "E\u0301lan",
    'Say "hi", Oak',
    "two\r\nlines",
    "back\\",
    "ゼモル",
    "𝒜ce",
    "ﬁne",
    "#1",
    "\ufeffMarked",
    *(f"Card {i}" for i in range(12)),
]
SET_NAMES = [
    None,
    "",
    "Ember Core",
    "EMBER CORE!",
    "Tides of Asia",
    "Tides Of Asia 2",
    "Old Vault",
    "NaN",
    "25th Ré",
]
SLUGS = [
    "",
    "ember",
    "Ember",
    "loud",
    "banned",
    "open-vault-vorlanth",
    "tides-of-asia-vorlanth",
    "25th-ré",
    "a/b=c %",
]
PRICES = [
    None,
    "",
    " ",
    "NaN",
    "$3",
    "1d",
    "inf",
    "-inf",
    "0",
    "-0",
    " 2.5 ",
    "2.50",
    "25e-1",
    ".5",
    "7",
    "7",
    "-1",
    "3",
]
DETAILS = [None, "", "Rare", "rare", " Rare", "é", "z"]
NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, 1.0, 1.0, 2.5, -4.0, 100.0]
WORDS = ["Draw", "draw", "a", "card", "É²", "x_1", ".\n", '"', "ゼモ", "12"]


def _generate_pages(rng):
    def random_card():
        prices = rng.choices([None, 0, 1, 1, 2.5], k=rng.randrange(4))
        variants = [
            {
                "price": p,
                "printing": rng.choice(DETAILS),
                "condition": rng.choice(DETAILS),
            }
            for p in prices
        ]
        return {
            "name": rng.choice(NAMES[1:]),
            "rarity": rng.choice(DETAILS),
            "variants": variants,
        }

    for scan_id in range(-2, 40):
        slug = rng.choice(SLUGS)
        n_pages = rng.randrange(4)
        for offset in [*range(0, 10 * n_pages + 20, 10), 5, -10]:
            payload = body(*(random_card() for _ in range(rng.randint(1, 7))))
            if offset == 10 * n_pages:
                payload = rng.choice(["{}", body(), '{"data": null}'])
            if rng.random() < 0.05:
                payload = rng.choice(
                    [None, payload[:-1], "null", body({"name": "no variants"})]
                )
            row = (
                scan_id,
                slug,
                offset,
                at(rng.randrange(3)),
                rng.choices([200, 399, 400], [20, 1, 1])[0],
                payload,
            )
            yield from [row] * rng.choices([0, 1, 3], [1, 20, 3])[0]


def _generate_retries(rng, pages):
    """Return pages for new scans that fail with a transient error, and retry responses for all scans."""
    failed_pages = [
        (scan_id, rng.choice(SLUGS), 0, at(0), rng.choice([408, 429, 599]), None)
        for scan_id in range(50, 80)
    ]
    bodies = [body({"name": "a", "variants": []})] * 6 + [
        body(),
        body() + "]",
        body({"name": "a", "variants": [1]}),
    ]
    responses = [
        (
            scan_id,
            slug,
            offset,
            attempt,
            at(9 + attempt),
            rng.choice([200] * 5 + [503, 429, 404]),
            rng.choice(bodies),
        )
        for scan_id, slug in sorted({page[:2] for page in pages + failed_pages})
        for offset in (0, 5, 10, 20, 30)
        for attempt in range(5)
        if rng.random() < 0.9
    ]
    return (
        failed_pages + [(*page[:2], 10, at(1), 200, body()) for page in failed_pages],
        responses + responses[::7],
    )


def _generate_changes(rng, ids, row_factory):
    return [
        (-i, rng.choice(ids), rng.random() < 0.3, *row_factory())
        for i in range(len(ids) // 2)
    ]


def _generate_csv_dump(rng):
    header = [
        "set",
        " Name ",
        "PRICE",
        "price",
        "variant",
        "condition",
        "rarity",
        "Note, if any",
        "",
    ]
    header = rng.sample(header, rng.randint(7, len(header)))
    values = {"set": SLUGS, "name": NAMES, "price": PRICES}
    buffer = io.StringIO()
    writer = csv.writer(buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
    writer.writerow(header)
    for _ in range(rng.randrange(15)):
        record = [
            rng.choice(values.get(column.strip().lower(), [*DETAILS, "N/A"]))
            for column in header
        ]
        writer.writerow(
            rng.choice([record, record, record, record[:3], [*record, "surplus"], []])
        )
    return rng.choice(["", "\ufeff", "\n"]) + buffer.getvalue()


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    pick = rng.choice

    def random_card_fields():
        description = pick(
            [None, "", *[" ".join(rng.choices(WORDS, k=rng.randrange(9)))] * 6]
        )
        return (
            pick(NAMES),
            description,
            *rng.choices(DETAILS, k=4),
            None,
            *rng.choices(NUMBERS, k=6),
            3.0,
            math.nan,
        )

    def random_set_listing():
        entries = [
            {"id": pick([None, *SLUGS]), "name": pick(SET_NAMES)}
            for _ in range(rng.randrange(5))
        ]
        return pick([None, "{}", "cut {", *[json.dumps({"data": entries})] * 9])

    def random_details():
        return rng.choices(DETAILS, k=3)

    match_levels = [None, "name+set", "name+set", "name-only"]
    probabilities = [None, math.nan, 0.0, 0.25, 0.5, 0.5, 1.0]
    tables = {
        "scan_requests": [
            (i, pick([None, "g", "g", "G"]), pick([*SET_NAMES, "old vault"]))
            for i in range(40)
        ],
        "set_listings": [
            (-i, pick("gG"), pick([200, 200, 200, 500]), random_set_listing())
            for i in range(20)
        ],
        "card_pages": list(_generate_pages(rng)),
        "price_files": [("empty_data.csv", at(0), "")]
        + [
            (
                f"{i}{pick(['_data.csv'] * 5 + ['_DATA.CSV', '/x_data.csv'])}",
                at(i),
                _generate_csv_dump(rng),
            )
            for i in range(30)
        ],
        "price_listings": [
            (
                pick([None, *SLUGS]),
                pick(NAMES),
                *random_details(),
                pick(PRICES),
                at(pick([0, 1439, 92 * 1440, 99 * 1440])),
            )
            for _ in range(300)
        ],
        "slug_rules": [
            ("ember", "Ember Core", False),
            ("loud", "EMBER CORE!", False),
            ("banned", "Old Vault", True),
            ("open-vault-vorlanth", None, False),
            ("", "", False),
            ("a/b=c %", "nan", False),
            ("x", "Unknown", False),
        ],
        "cards": [(2**62 + i, *random_card_fields()) for i in range(50)],
        "card_sets": list(enumerate([*SET_NAMES, "Ember Core"])),
        "card_set_links": [
            (i, pick([None, *range(2**62 + 5, 2**62 + 53)]), pick([None, *range(11)]))
            for i in range(200)
        ],
        "training_rows": [
            (
                100 - 3 * i,
                None,
                *random_card_fields(),
                pick(SET_NAMES),
                pick(NUMBERS),
                *random_details(),
                pick(match_levels),
            )
            for i in range(90)
        ],
        "holdout_scores": [
            *(
                (
                    i,
                    pick("aaabB"),
                    pick([0, 0, 1, 2]),
                    pick([0, 1, -1]),
                    pick(probabilities),
                )
                for i in range(99)
            ),
            (100, "only low", 0, 0, 0.5),
            (101, "unscored", 1, 0, None),
        ],
    }
    card_ids, (failed_scan_pages, retries) = range(
        2**62, 2**62 + 56
    ), _generate_retries(rng, tables["card_pages"])
    return tables | {
        "card_pages": tables["card_pages"] + failed_scan_pages,
        "page_retries": retries,
        "card_changes": _generate_changes(rng, card_ids, random_card_fields),
        "set_changes": _generate_changes(
            rng, range(12), lambda: [pick([*SET_NAMES, "Open Vault"])]
        ),
        "link_changes": _generate_changes(
            rng,
            range(150, 230),
            lambda: (pick([None, *card_ids]), pick([None, *range(12)])),
        ),
        "rule_changes": _generate_changes(
            rng, SLUGS * 3, lambda: (pick(SET_NAMES), rng.random() < 0.3)
        ),
    }


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        records = [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema),
            output_dir / f"{name}.parquet",
            write_statistics=False,
        )
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, seed: int) -> str:
    return write_tables(output_dir, generate_edge_case_tables(seed))
