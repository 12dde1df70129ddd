"""Tests for reading CSV across input splits. All file contents, including malformed ones, are synthetic."""

import csv
import datetime
import gzip
import random

import pytest
from pyspark.errors import PySparkException

from marlstone.plans.products.catalogue import load_product_export
from marlstone.sources import records
from marlstone.sources.delimited import read_csv
from marlstone.sources.tables import SCHEMAS
from tests import brute_force

pytestmark = pytest.mark.usefixtures("bare_workers")


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize(("line_end", "sep"), [("\n", ","), ("\r\n", "|")])
def test_parallel_read_preserves_rows_across_splits(
    spark, tmp_path, small_splits, line_end, sep
):
    rng = random.Random(0)

    def random_cell() -> str | None:
        return rng.choice(
            [
                None,
                *[
                    "".join(
                        rng.choices(',|""\\ \t\r\n\n#aé\0\uffff', k=rng.randint(0, 9))
                    )
                ]
                * 5,
            ]
        )

    rows = [(i, random_cell(), random_cell()) for i in range(1500)]
    # This value spans several whole splits and contains text that looks like CSV records.
    rows[700] = (700, "1,x,y\n" * 1500, '"\n"')
    for name, file_rows in {
        "large.csv": rows,
        "small.csv": rows[:2],
        "bare.csv": [],
    }.items():
        with (tmp_path / name).open("w", encoding="utf-8-sig", newline="") as file:
            writer = csv.writer(
                file, delimiter=sep, lineterminator=line_end, quoting=csv.QUOTE_STRINGS
            )
            writer.writerows([("id", "two\nlines", "a.b"), *file_rows])
    result = read_csv(
        spark, str(tmp_path), "id int, `two\nlines` string, `a.b` string", sep=sep
    ).collect()
    assert sorted(map(tuple, result), key=lambda row: row[0]) == sorted(
        rows + rows[:2], key=lambda row: row[0]
    )
    lines = records._materialize_lines(
        spark, f"{tmp_path}/large.csv", "UTF-8"
    ).toPandas()
    bytes_by_task = lines.bytes.groupby(lines.read_no // 2**33).sum()
    assert len(bytes_by_task) > 15 and bytes_by_task.max() < 2100


def test_infers_schema_from_all_rows_of_gzipped_latin1_file(spark, tmp_path):
    text = "a,b,c,d,e,f,g\n\n1,1,1,true,2020-02-29,1d,\r\n\r\nNA,3000000000,-2e-1,FALSE,,é,"
    (tmp_path / "in.csv.gz").write_bytes(gzip.compress(text.encode("latin-1")))
    df = read_csv(spark, str(tmp_path), null_markers=["NA"], encoding="ISO-8859-1")
    assert [dtype for _, dtype in df.dtypes] == [
        "int",
        "bigint",
        "double",
        "boolean",
        "date",
        "string",
        "string",
    ]
    first_row = (1, 1, 1.0, True, datetime.date(2020, 2, 29), "1d", None)
    assert df.collect() == [
        first_row,
        (None, 3_000_000_000, -0.2, False, None, "é", None),
    ]


@pytest.mark.parametrize(
    ("body", "message"),
    [
        ('1,5" nail\n2,x\n3,7" nail\n', "Stray quote"),
        ('1,"never closed\n2,x\n', "Stray quote"),
        ('1,"never closed\n' + "2,x\n" * 100, "stray quote"),
    ],
    ids=["within values", "unclosed", "too long"],
)
def test_stray_quote_raises_instead_of_merging_rows(
    spark, tmp_path, monkeypatch, body, message
):
    monkeypatch.setattr(records, "MOST_RECORD_BYTES", 100)
    (tmp_path / "in.csv").write_text(f"id,name\n{body}")
    with pytest.raises((PySparkException, ValueError), match=message):
        read_csv(spark, str(tmp_path), "id int, name string").collect()


def test_null_markers_match_whole_fields_in_all_columns_except_id(spark, tmp_path):
    header = ",".join(field.split()[0] for field in SCHEMAS["products"].split(","))
    (tmp_path / "in").mkdir()
    body = 'NA,1,"NA",na, NA,-1.#IND,NAN,#N/A N/A,true," "\nP2,0,"",None,null,0.1,,"NULL",False,?\n'
    (tmp_path / "in" / "products.csv").write_text(f"{header}\n{body}")
    assert sorted(
        load_product_export(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()
    ) == [
        ("NA", 1, None, "na", " NA", None, None, None, True, " "),
        ("P2", 0, None, "None", None, 0.1, None, None, False, "?"),
    ]
    assert list(
        brute_force.read_report(tmp_path / "out", "missing_values").missing
    ) == [0, 0, 2, 0, 1, 1, 2, 2, 0, 0]
    (tmp_path / "in" / "products.csv").write_text(f"{header}\n?,0,NA,?,?,?,?,?,?,?\n")
    assert load_product_export(
        spark, f"{tmp_path}/in", null_markers=["?"]
    ).collect() == [("?", 0, "NA", *[None] * 7)]
