import csv
import io
import math
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pricelens.operators.prices import build_price_list
from pricelens.sources.csv_tables import read_csv
from pricelens.sources.outputs import export_csv
from pricelens.sources.user_tables import read_csv_by_name, read_csv_text
from tests.builders import collect_multiset

# Synthetic price dumps, intentionally malformed.
DUMPS = {
    "reordered_data.csv": '\ufeff\r\nPrice, NAME ,Set\r\n1,"A, ""B""\r\nC",s\r\n\r\n 2 ,N/A\r\n3,12" figure,s,surplus',
    "colliding_data.csv": 'set,name,Price,rarity,price\ns,"None",old,"",4\n  \ns,"None",old,"",4\n',
    "_underscored_data.csv": "set,name,price\ns,a,5\n",
    ".dotted_data.csv": "set,name,price\ns,a,6\n",
    "_no_name_data.csv": "set,price\ns,7\n",
    "header only_data.csv": "set,name,price",
    "no_set_data.csv": "name,price\na,1\n",
    "drifted_data.csv": "set,Card-Name,Price ($)\ns,a,1\n",
    "blank_data.csv": "\n\n",
    "empty_data.csv": "",
    "backup_data.csv.bak": "set,name,price\ns,a,1\n",
    "LOUD_DATA.CSV": "set,name,price\ns,a,1\n",
    "old/nested_data.csv": "set,name,price\ns,a,1\n",
    "year=2024/nested_data.csv": "set,name,price\ns,a,1\n",
}
LISTINGS = {
    ("reordered_data.csv", "s", 'A, "B"\r\nC', None, None, None, "1"): 1,
    ("reordered_data.csv", None, None, None, None, None, " 2 "): 1,
    ("reordered_data.csv", "s", '12" figure', None, None, None, "3"): 1,
    ("colliding_data.csv", "s", None, None, None, None, "4"): 2,
    ("_underscored_data.csv", "s", "a", None, None, None, "5"): 1,
    (".dotted_data.csv", "s", "a", None, None, None, "6"): 1,
}
MISSING_COLUMNS = {
    "reordered_data.csv": "",
    "colliding_data.csv": "",
    "_underscored_data.csv": "",
    ".dotted_data.csv": "",
    "_no_name_data.csv": "name",
    "header only_data.csv": "",
    "no_set_data.csv": "set",
    "drifted_data.csv": "name,price",
    "blank_data.csv": "set,name,price",
    "empty_data.csv": "set,name,price",
}


def write_files(folder, contents):
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content.encode())
    return str(folder)


def test_csv_round_trip_preserves_values(spark, table, tmp_path):
    texts = [
        "a\r\nb",
        "a\nb",
        " x ",
        "None",
        'q"q',
        "b\\",
        '\\"',
        '""',
        "#c",
        "ゼ’",
        "\n",
        None,
    ]
    rows = [
        (text, 2**63 - 1 - i, [math.inf, -math.inf, 1e-300][i % 3])
        for i, text in enumerate(texts)
    ]
    schema = "text string, id bigint, number double"
    path = export_csv(
        table(schema, [*rows, ("", 0, math.nan)]), str(tmp_path), "values"
    )
    assert collect_multiset(read_csv(spark, path, schema)) == Counter(
        [*rows, (None, 0, None)]
    )
    assert collect_multiset(
        read_csv(spark, path, schema, keep_empty_text=True)
    ) == Counter([*rows, ("", 0, None)])
    assert read_csv(spark, path).dtypes == [
        ("text", "string"),
        ("id", "bigint"),
        ("number", "double"),
    ]


def test_csv_round_trip_preserves_arbitrary_text(spark, table, tmp_path):
    rng = random.Random(1)
    # Fuzz with characters that CSV tools often treat specially.
    characters = "a ,\"'\r\n\\\t#\x00\x1f\x85\ufeff\u2028𝒜"
    texts = [
        None,
        *("".join(rng.choices(characters, k=rng.randrange(5))) for _ in range(2000)),
    ]
    rows = list(zip(texts, reversed(texts)))
    schema = "a string, b string"
    path = export_csv(table(schema, rows), str(tmp_path), "texts")
    assert collect_multiset(
        read_csv(spark, path, schema, keep_empty_text=True)
    ) == Counter(rows)


def test_csv_columns_are_cast_by_name(spark, tmp_path):
    files = {
        "a.csv": "atk,a.code,id\r\ninf,007,7.0\r\n",
        "b.csv": 'atk,a.code,id\n?,"1,\n""2""",9007199254740993\n,,1',
    }
    df = read_csv_by_name(
        spark, write_files(tmp_path, files), "id bigint, atk double, absent int"
    )
    assert collect_multiset(df) == Counter(
        [(math.inf, "007", 7), (None, '1,\n"2"', 9007199254740993), (None, None, 1)]
    )


def test_read_fails_on_inconsistent_column_order(spark, tmp_path):
    folder = write_files(
        tmp_path,
        {"a.csv": "id,card_id,set_id\n1,2,3\n", "b.csv": "id,set_id,card_id\n4,5,6\n"},
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_csv_by_name(
            spark, folder, "id bigint, card_id bigint, set_id bigint"
        ).collect()


@pytest.mark.parametrize(
    "hazards", ["", "\ufeff", "\n\n\r\ufeff"], ids=["plain", "marked", "spanning_lines"]
)
def test_large_csv_is_split_across_partitions_without_changing_values(
    spark, tmp_path, configure, as_if_large, hazards
):
    rng, buffer = random.Random(3), io.StringIO()
    # Fuzz with characters that CSV tools often treat specially.
    characters = "aa ,\"'\\\t#\x00\x1f\x85\u2028𝒜" + hazards
    rows = [
        tuple(
            "".join(rng.choices(characters, k=rng.randrange(9))) or None for _ in "abc"
        )
        for _ in range(4000)
    ]
    csv.writer(buffer).writerows([("a", "b `c`", ""), *rows])
    configure({"spark.sql.files.maxPartitionBytes": "5000"})
    df = read_csv_text(
        spark,
        write_files(tmp_path, {"table.csv": "\ufeff" + buffer.getvalue() + " \r\n"}),
    )
    assert df.columns == ["a", "b `c`", "_c2"] and collect_multiset(df) == Counter(rows)
    assert max(collect_multiset(df, F.spark_partition_id()).values()) < len(rows) / 4
    assert ("FileScan csv" in df._jdf.queryExecution().executedPlan().toString()) == (
        not hazards
    )


def test_multiline_value_does_not_affect_parsing_of_other_records(spark, tmp_path):
    # Synthetic records, intentionally malformed.
    base_csv = 'a,b\n"B" x,1\n12" figure,2\n\n"p"q"r",3\nshort\n1,2,3\n#,""\na,b\n'
    base_dir, multiline_dir = (
        write_files(tmp_path / str(len(suffix)), {"t.csv": base_csv + suffix})
        for suffix in ("", '"x\ny",4\r5,6')
    )
    assert collect_multiset(read_csv_text(spark, multiline_dir)) == collect_multiset(
        read_csv_text(spark, base_dir)
    ) + Counter([("x\ny", "4"), ("5", "6")])


def test_price_list_is_sorted_across_part_files(table, tmp_path, as_if_large):
    schema = "set_name string, name string, price_market double, rarity string, variant string, condition string"
    ranked_df = build_price_list(
        table(schema, [("s", f"card {i}", float(i % 7)) for i in range(200)])
    )
    files = sorted(
        Path(
            export_csv(ranked_df.orderBy("list_position"), str(tmp_path), "list")
        ).glob("*.csv")
    )
    rows = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert len(files) > 1 and [int(row["list_position"]) for row in rows] == list(
        range(1, 201)
    )
    assert rows == sorted(
        rows, key=lambda row: (-float(row["price_market"]), row["name"])
    )
