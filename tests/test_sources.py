"""Tests for readers, writers and persisted summaries. All file contents, including malformed ones, are synthetic."""

import gzip

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from marlstone.plans.docs.corpus import load_wide_files
from marlstone.plans.landed import files
from marlstone.plans.population.growth import population_leaders_report
from marlstone.plans.products.catalogue import product_cleaning, product_csv_round_trip
from marlstone.plans.ratings.item_summary import ItemSummary, item_summary_upsert
from marlstone.plans.ratings.recommendations import similar_title_recommendations
from marlstone.sources import delimited
from marlstone.sources.lines import read_lines
from marlstone.sources.tables import read_table
from marlstone.workspace import create_literal_df
from tests import brute_force
from tests.comparison import assert_same_rows

cells = st.none() | st.text(',"\\ \t\r\n#aé\0\ufeff', max_size=6)


@settings(max_examples=8, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 9), cells, st.none() | st.floats(-1e300, 1e300), cells
        ),
        min_size=60,
    )
)
def test_csv_round_trip_preserves_values(spark, tmp_path_factory, rows):
    df = create_literal_df(spark, rows, "id int, a string, x double, b string")
    csv_dir = tmp_path_factory.mktemp("csv")
    delimited.write_csv(df, f"{csv_dir}/out")
    result = delimited.read_exported_csv(spark, f"{csv_dir}/out", df.schema).collect()
    assert sorted(map(tuple, result), key=repr) == sorted(rows, key=repr)


def test_reads_csv_with_crlf_line_endings_and_inferred_schema(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(b'id,note\r\n1,"a, ""b"""\r\n2,\r\n')
    assert delimited.read_csv(spark, str(tmp_path)).collect() == [
        (1, 'a, "b"'),
        (2, None),
    ]


def test_new_export_supersedes_previous_version_without_deleting_files(
    spark, data_dir, tiny_dir, tmp_path
):
    product_csv_round_trip(spark, data_dir, str(tmp_path))
    first_version_files = set(tmp_path.glob("products_csv/v00000000-*/*.csv"))
    assert product_csv_round_trip(spark, tiny_dir, str(tmp_path)).count() == 220
    assert first_version_files and first_version_files < set(tmp_path.rglob("*.csv"))


def test_wide_files_are_unioned_by_column_name(spark, tmp_path):
    for name, content in {
        "training": "ID,a,b,label\n1,0,0.5,3\n2,0,0,0\n",
        "scoring": "ID,b,a\n3,0.25,1\n",
    }.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "part.csv").write_text(content)
    assert sorted(load_wide_files(spark, str(tmp_path)).collect()) == [
        (1, "training", 3, [1], [0.5]),
        (2, "training", 0, [], []),
        (3, "scoring", None, [0, 1], [1.0, 0.25]),
    ]
    (tmp_path / "scoring" / "part.csv").write_text("ID,a,c\n")
    with pytest.raises(ValueError, match=r"\['b', 'c'\]"):
        load_wide_files(spark, str(tmp_path))


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    for name, count in {"long.txt": 900, "short.txt": 3}.items():
        (tmp_path / name).write_text("".join(f"{i}\n" for i in range(1, count + 1)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        lines = read_lines(spark, str(tmp_path)).toPandas()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(lines.groupby("file_id").size()) == [3, 900]
    assert (lines.line_no == lines.line_text.astype(int)).all()


def test_extracts_map_markers_from_script_files(spark, tmp_path):
    (tmp_path / "map.js").write_text(
        "// ward\nvar marker_ab = L.marker([-1.5, 2],{});\n"
    )
    markers_df = files.map_marker_extraction(spark, "", files=str(tmp_path)).drop(
        "file_id"
    )
    assert markers_df.collect() == [(2, 1, "ab", -1.5, 2.0)]


def test_rating_load_separates_valid_and_rejected_records(spark, tmp_path):
    (tmp_path / "new.tsv").write_text("1\t2\t3.5\t\nbroken\n")
    files.rating_file_load(spark, "", f"{tmp_path}/out", f"{tmp_path}/new.tsv")
    assert spark.read.parquet(f"{tmp_path}/out/ratings").collect() == [
        (1, 2, 3.5, None)
    ]
    assert spark.read.parquet(f"{tmp_path}/out/rejected").drop("file_id").collect() == [
        (2, "broken", "field_count")
    ]


def test_loads_word_vectors_from_plain_and_gzipped_files(spark, tmp_path):
    (tmp_path / "a.vec").write_text("1 2\nnull 1 -2e-1\n")
    (tmp_path / "b.vec.gz").write_bytes(gzip.compress(b"1 2\nx_1 0.5 4\n"))
    files.word_vector_file_load(
        spark, "", f"{tmp_path}/out", f"{tmp_path}/*.vec*", dimensions=2
    )
    loaded = sorted(spark.read.parquet(f"{tmp_path}/out/word_vectors").collect())
    assert loaded == [
        ("null", True, pytest.approx([1, -0.2])),
        ("x_1", False, [0.5, 4]),
    ]


def test_loads_population_counts_from_csv(spark, tiny_dir, tmp_path):
    population = brute_force.read(tiny_dir, "population")
    population.to_csv(tmp_path / "counts.csv", index=False)
    report_df = population_leaders_report(
        spark, "", f"{tmp_path}/out", f"{tmp_path}/counts.csv"
    )
    assert_same_rows(
        report_df.toArrow(), population_leaders_report(spark, tiny_dir).toArrow()
    )
    is_numeric = population.head_count.fillna("").str.isdigit()
    assert len(pd.read_parquet(tmp_path / "out/set_aside")) == (~is_numeric).sum()
    totals = brute_force.read_report(tmp_path / "out", "group_totals")
    assert totals.people.sum() == population.head_count[is_numeric].astype(int).sum()


def test_recommendations_from_files_for_given_seed_title(spark, data_dir, tmp_path):
    read_table(spark, data_dir, "ratings").write.csv(f"{tmp_path}/ratings", sep="\t")
    delimited.write_csv(read_table(spark, data_dir, "titles"), f"{tmp_path}/titles")
    expected_df = similar_title_recommendations(spark, data_dir)
    seed_title = expected_df.first().seed_title
    result_df = similar_title_recommendations(
        spark, "", [seed_title], 5, f"{tmp_path}/ratings", f"{tmp_path}/titles"
    )
    assert_same_rows(
        result_df.toArrow(),
        expected_df.where(F.col("seed_title") == seed_title).toArrow(),
    )


def test_item_summary_upsert_is_idempotent_and_atomic(spark, tiny_dir, tmp_path):
    lines_df = files.landed_lines(spark, tiny_dir, "ratings")
    last_file_df = lines_df.where(
        F.col("file_id") == lines_df.agg(F.max("file_id")).first()[0]
    )
    summary = ItemSummary(spark, f"{tmp_path}/item_summary")
    summary.start_from(read_table(spark, tiny_dir, "ratings"))
    initial_snapshot = summary.read().toArrow()
    with pytest.raises((PySparkException, Py4JJavaError)):
        summary.merge(
            lines_df.withColumn("line_text", F.raise_error("stopped").cast("string"))
        )
    assert_same_rows(
        ItemSummary(spark, f"{tmp_path}/item_summary").read().toArrow(),
        initial_snapshot,
    )

    summary.merge(last_file_df)
    for _ in range(2):
        merged_df = item_summary_upsert(spark, tiny_dir, str(tmp_path))
    assert_same_rows(
        merged_df.toArrow(), item_summary_upsert(spark, tiny_dir).toArrow()
    )


def test_null_markers_parse_as_null_and_malformed_values_raise(spark, tmp_path):
    (tmp_path / "marked.csv").write_text("price,name\nNA,null\n,N/A\n2.5,NAN\n")
    df = delimited.read_marked_csv(spark, str(tmp_path), "price double, name string")
    assert df.collect() == [(None, None), (None, None), (2.5, "NAN")]
    with pytest.raises((PySparkException, Py4JJavaError), match="Malformed price: NA"):
        delimited.read_marked_csv(
            spark, str(tmp_path), "price double, name string", ["-"]
        ).collect()


def test_cleaning_reports_null_counts_before_and_after_imputation(
    spark, data_dir, tmp_path
):
    cleaned = product_cleaning(spark, data_dir, str(tmp_path)).toPandas()
    report = brute_force.read_report(tmp_path, "missing_values").set_index(
        "column_name"
    )
    raw = brute_force.read(data_dir, "products").query("not list_price > 3e6")
    assert report.missing_before.to_dict() == raw.isna().sum().to_dict()
    assert report.missing_after.to_dict() == cleaned.isna().sum().to_dict()
