"""Tests for the text, CSV, JSON export and database readers."""

import csv
import gzip
import io
import json
from random import Random

import pytest
from pyspark.sql import functions as F

from isotherm.cleaning import policies
from isotherm.session import changed_settings
from isotherm.sources.databases import Connection
from isotherm.sources.export_files import read_export
from isotherm.sources.policy_file import read_policy_file
from isotherm.sources.text_files import read_numbered_lines
from tests.support import assert_same_rows

HEADER = ";".join(policies.DEFAULT_HEADER)
DOCUMENTS = {
    "a": {
        "year": 2020,
        "text": "2020",
        "gone": None,
        "nested": {"big": 10**30, "small": 1e-300},
    },
    "b": {"note": 'é "quoted" \\ \n ]},{"id":{[ \\', "list": [1, [2.5], {}]},
    "_design/index": {},
}
ENTRIES = [
    *(
        {"id": doc_id, "value": {"rev": "1-a"}, "doc": doc}
        for doc_id, doc in DOCUMENTS.items()
    ),
    {"id": "without", "value": {"rev": "1-a"}},
    {"id": "deleted", "value": {"rev": "2-b"}, "doc": None},
]


@pytest.fixture
def tiny_splits(spark):
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "256"}):
        yield


def test_lines_are_numbered_in_file_order(spark, tmp_path, tiny_splits):
    lines = [f"line {i} " + "x" * (i % 40) for i in range(300)]
    (tmp_path / "a.csv").write_text("\n".join(lines[:20]))
    (tmp_path / "b.csv").write_text("\n".join(lines[20:200]))
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress("\n".join(lines[200:]).encode()))
    rows = sorted(read_numbered_lines(spark, tmp_path).collect())
    assert [row.line for row in rows] == lines
    assert len({row.line_id for row in rows}) == len(lines)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_parses_multiline_records_across_splits(spark, tmp_path, tiny_splits, line_end):
    rng = Random(0)
    tokens = ['"', '""', ";", "\n", "\r\n", '";\n"', "\\", "é", "word ", "\n\n"]
    texts = [
        "".join(rng.choices(tokens, k=rng.choice([0, 1, 3, 9, 400]))) for _ in range(60)
    ]
    content = io.StringIO()
    for i, text in enumerate(texts):
        quoting = csv.QUOTE_ALL if i % 2 else csv.QUOTE_MINIMAL
        writer = csv.writer(
            content, delimiter=";", lineterminator=line_end, quoting=quoting
        )
        writer.writerow([i, text, 2020, "Europe", "", "", "1,5", text[:3]])
    (tmp_path / "policy.csv").write_bytes(
        f"\ufeff{HEADER}{line_end}{content.getvalue()}".encode()
    )

    parsed_df = policies.parse_records(read_policy_file(spark, tmp_path / "policy.csv"))
    rows = policies.get_valid_records(parsed_df).orderBy("record_id").collect()
    assert [(row.policy_raw, row.pays) for row in rows] == [
        (text, text[:3]) for text in texts
    ]
    assert [
        row.record_text for row in policies.get_rejected_records(parsed_df).collect()
    ] == [HEADER]


def test_malformed_quoting_does_not_affect_other_records(spark, tmp_path, tiny_splits):
    # The quoting is intentionally malformed.
    unquoted = [f"{i};plain;x" for i in range(100)]
    records = [
        '1;a 5" pipe;x',
        '2;"closed" early;x',
        '3;"closed by the next',
        *unquoted,
        '4;"a;b";x',
    ]
    records += ['5;"sound\n;and long";x', '6;"never closed', *unquoted, "7;next file"]
    (tmp_path / "a.csv").write_text("\n\n".join(records[:-1]))
    (tmp_path / "b.csv").write_text(records[-1])
    rows = sorted(read_policy_file(spark, tmp_path).collect())
    assert [row[1:] for row in rows] == [(record, None) for record in records]


def test_resolves_columns_by_header_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'Short_name;Note;"Year";Index;bm25_score_first;sector;Policy_Type;IPCC_Region;Policy_raw\n'
        "Ul;x;2020;7;1,5;Energy;Target;Europe;Text\n"
    )
    (tmp_path / "b.csv").write_text(
        f"{HEADER}\n7;Text;2020;Europe;Target;Energy;1,5;Ul"
    )
    valid_df = policies.get_valid_records(
        policies.parse_records(read_policy_file(spark, tmp_path))
    )
    expected = ("Europe", 2020, 7, 1.5, "Text", "Target", "Energy", "Ul")
    assert_same_rows(valid_df.drop("record_id"), [expected] * 2)

    (tmp_path / "c.csv").write_text(HEADER.replace("sector", "Note"))
    with pytest.raises(Exception, match="c.csv lacks the columns sector"):
        read_policy_file(spark, tmp_path)


@pytest.mark.parametrize("split_bytes", [64, 2**27])
def test_reads_export_with_any_json_layout_and_split_size(spark, tmp_path, split_bytes):
    extra_fields = {
        "before": [ENTRIES[0]],
        "nested": {"rows": [ENTRIES[0]]},
        "text": ',"rows":[{',
    }
    export = {**extra_fields, "rows": ENTRIES, "after": [ENTRIES[0]]}
    lines = ",\r\n".join(map(json.dumps, ENTRIES))
    (tmp_path / "a.json").write_text(
        json.dumps(export, ensure_ascii=False), encoding="utf-8"
    )
    (tmp_path / "b.json").write_text(json.dumps(export, indent=2))
    (tmp_path / "c.json").write_text(
        f' {{"total_rows":5,"offset":0,"rows":[\r\n{lines}\r\n]}}\n'
    )
    (tmp_path / "d.json").write_text('{"rows": []}')
    with changed_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    ):
        rows = sorted(read_export(spark, tmp_path).collect())
    expected = [(doc_id, DOCUMENTS[doc_id]) for doc_id in sorted([*DOCUMENTS] * 3)]
    assert [(row.doc_id, json.loads(row.doc)) for row in rows] == expected


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        (json.dumps({"rows": ENTRIES})[:-40], "cut short"),
        ('{"rows":[{"id" 1}]}', "MALFORMED"),
    ],
    ids=["truncated", "corrupted"],
)
def test_malformed_export_raises(spark, tmp_path, text, complaint):
    (tmp_path / "a.json").write_text(text)
    with pytest.raises(Exception, match=complaint):
        read_export(spark, tmp_path).collect()


@pytest.mark.parametrize("ids", [[None, *range(-5, 95)], [7], []], ids=len)
def test_jdbc_read_partitions_by_id_range_and_returns_all_rows(spark, ids):
    # Derby runs embedded in the test JVM and does not open a port.
    url = f"jdbc:derby:memory:ranges{len(ids)};create=true"
    rows = [(f"name {country_id}", country_id) for country_id in ids]
    spark.createDataFrame(rows, "Name string, CountryID bigint").write.jdbc(
        url, "Country"
    )
    df = Connection("jdbc", {"url": url, "numPartitions": "4"}).read(spark, "Country")
    assert df.dtypes == [("Name", "string"), ("CountryID", "bigint")]
    assert_same_rows(df, rows)
    assert df.select(F.spark_partition_id()).distinct().count() == min(len(ids), 4)


def test_connection_repr_hides_options():
    # This is a dummy password, not a real credential.
    assert "made-up" not in repr(Connection("jdbc", {"password": "made-up"}))
