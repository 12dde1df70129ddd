from collections import Counter

import pandas as pd
import pytest
from pyspark.errors import PythonException

import corpus_pipeline
from marlstone.llm.simhash import near_duplicate_groups
from marlstone.workspace import materialize
from tests.llm.corpora import assert_extra_columns_preserved, make_edge_case_docs


def test_each_stage_produces_expected_output(spark, data_dir, tmp_path):
    result_pdf = corpus_pipeline.run(spark, data_dir, str(tmp_path)).toPandas()
    filtered_pdf, deduped_pdf, decontaminated_pdf, mixed_pdf, _ = (
        pd.read_parquet(tmp_path / name) for name, _ in corpus_pipeline.STAGES
    )
    tables = ("documents", "labels", "benchmark")
    docs_pdf, labels_pdf, benchmark_pdf = (
        pd.read_parquet(f"{data_dir}/{name}.parquet") for name in tables
    )
    assert all(
        list(stage_pdf.columns) == list(docs_pdf.columns)
        for stage_pdf in (filtered_pdf, deduped_pdf, decontaminated_pdf, mixed_pdf)
    )

    assert (
        labels_pdf.doc_id.isin(filtered_pdf.doc_id) == labels_pdf.quality
    ).mean() > 0.99
    groups_pdf = near_duplicate_groups(
        spark.read.parquet(f"{tmp_path}/quality")
    ).toPandas()
    assert sorted(deduped_pdf.doc_id) == sorted(set(groups_pdf.component_id)) and len(
        deduped_pdf
    ) < len(filtered_pdf)
    is_contaminated = deduped_pdf.text.map(
        lambda text: any(passage in text for passage in benchmark_pdf.text)
    )
    assert is_contaminated.any() and sorted(decontaminated_pdf.doc_id) == sorted(
        deduped_pdf.doc_id[~is_contaminated]
    )
    assert (
        set(mixed_pdf.doc_id) < set(decontaminated_pdf.doc_id)
        and mixed_pdf.doc_id.value_counts().max() == 2
    )
    sampled_words, available_words = (
        stage_pdf.text.str.split().str.len().sum()
        for stage_pdf in (mixed_pdf, decontaminated_pdf)
    )
    assert sampled_words == pytest.approx(1.5 * available_words, rel=0.01)
    assert (
        sorted(result_pdf.doc_id) == sorted(mixed_pdf.doc_id)
        and not result_pdf.duplicated(["shard", "slot"]).any()
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_edge_case_rows_and_empty_input(spark, tiny_dir, odd, empty, stage):
    result_df = materialize(stage(spark, odd, tiny_dir))
    added_columns = ("shard", "slot") if stage is corpus_pipeline.shard else ()
    assert sorted(result_df.columns) == sorted(odd.columns)
    output_counts = Counter(
        map(tuple, result_df.select("doc_id", "text", "source").collect())
    )
    input_counts = Counter(make_edge_case_docs())
    assert output_counts <= (
        input_counts + input_counts if stage is corpus_pipeline.mix else input_counts
    )
    if stage is corpus_pipeline.drop_near_duplicates:
        assert Counter(
            doc[0] for doc in (input_counts - output_counts).elements()
        ) == Counter([31, 32, 37, 38, None])
    elif stage in (corpus_pipeline.decontaminate, corpus_pipeline.shard):
        assert output_counts == input_counts
    assert_extra_columns_preserved(result_df, *added_columns)
    assert stage(spark, empty, tiny_dir).count() == 0


def test_quality_filter_keeps_all_rows_without_labels(spark, tiny_dir, odd, tmp_path):
    pd.read_parquet(f"{tiny_dir}/labels.parquet")[:0].to_parquet(
        tmp_path / "labels.parquet"
    )
    assert corpus_pipeline.filter_quality(spark, odd, str(tmp_path)).count() == len(
        make_edge_case_docs()
    )


def test_package_is_not_importable_on_test_workers(spark):
    with pytest.raises(PythonException, match="lack this package"):
        spark.range(0, 1, 1, 1).mapInArrow(
            lambda batches: __import__("marlstone"), "id long"
        ).collect()
