"""Test the corpus pipeline stages, from raw documents to packed sequences."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from holdfast.llm.decontamination import find_contamination
from holdfast.llm.queries import read_table
from holdfast.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, table, with_conflicting_columns
from tests.llm.test_near_duplicates import expected_groups


@pytest.fixture(scope="module")
def results(spark, tiny_dir):
    edge_cases_df = table(spark, EDGE_CASE_ROWS).withColumn(
        "doc_id", F.col("doc_id").bitwiseXOR(2**40)
    )
    docs_df = read_table(spark, tiny_dir, "documents").unionByName(
        edge_cases_df, allowMissingColumns=True
    )
    results = {
        "input": (
            docs_df := with_conflicting_columns(
                docs_df, "score", "spans", "component_id", "group"
            )
        )
    }
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs_df = materialize(stage(spark, docs_df, tiny_dir))
    return results


def collect_doc_ids(df):
    return {row.doc_id for row in df.select("doc_id").collect()}


def test_stages_preserve_schema_and_never_add_documents(results):
    *stage_dfs, packed_df = results.values()
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs)
    ids = [collect_doc_ids(df) for df in stage_dfs]
    assert all(output_ids <= input_ids for input_ids, output_ids in zip(ids, ids[1:]))
    assert collect_doc_ids(packed_df) == ids[-1]


def test_filters_drop_low_quality_and_keep_high_quality_documents(
    spark, tiny_dir, results
):
    labels_df = read_table(spark, tiny_dir, "labels")
    retained_ids = collect_doc_ids(results["language"])
    assert not collect_doc_ids(labels_df.filter("quality = 0")) & retained_ids
    assert collect_doc_ids(labels_df.filter("quality = 1")) <= retained_ids
    assert results["language"].filter("text is null or trim(text) = ''").isEmpty()


def test_deduplication_keeps_one_document_per_group(results):
    input_rows = results["language"].select("doc_id", "text").collect()
    canonical_ids = {component for _, _, component in expected_groups(input_rows)}
    assert (
        collect_doc_ids(results["near_duplicates"])
        == canonical_ids
        != collect_doc_ids(results["language"])
    )


def test_decontamination_removes_benchmark_passages_and_preserves_clean_texts(
    spark, tiny_dir, results
):
    benchmark_df = read_table(spark, tiny_dir, "benchmark")
    cleaned_df = results["decontamination"]
    before = find_contamination(results["near_duplicates"], benchmark_df).collect()
    after = {
        row.doc_id: row
        for row in find_contamination(cleaned_df, benchmark_df).collect()
    }
    assert any(row.n_hit for row in before)
    assert all(
        row.n_hit == 0 and row.n_chars == len(row.text) for row in after.values()
    )
    assert all(after[row.doc_id].text == row.text for row in before if not row.n_hit)


def test_empty_tables_produce_empty_output(spark, tiny_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, tiny_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
