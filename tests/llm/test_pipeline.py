import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    collect_sorted_by_id,
    create_df,
    run_job_sql,
    read_parquet_rows,
)
from trialsync.storage.folder import Folder
from trialsync.storage.workspace import get_shared_folder, stage

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = (
    "score",
    "lang_pred",
    "document",
    "identity",
    "kept",
    "contaminated",
    "ids",
    "a.b",
)


def list_staged_tables(spark):
    return set(Folder(spark, get_shared_folder(spark)).find("trialsync-*"))


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, corpus):
    contaminated_ids = {
        row["doc_id"]
        for row in run_job_sql(corpus, "benchmark_overlap")
        if row["n_hit"]
    }
    deduplicated_ids = {
        row["doc_id"]
        for row in run_job_sql(corpus, "near_duplicate_groups")
        if row["kept"]
    }
    clean_rows = [
        (row["doc_id"], row["text"], row["lang"])
        for row in read_parquet_rows(corpus, "documents")[:150]
        if row["doc_id"] in deduplicated_ids - contaminated_ids
        and len(row["text"]) > 1000
    ]
    (_, text, lang), benchmark_text = (
        clean_rows[0],
        read_parquet_rows(corpus, "benchmark")[0]["text"],
    )
    words = text.split()
    dropped_by_stage = [
        [(-1, None, "en"), (-2, "", None), (-3, "123 !!!", "de")],
        [
            clean_rows[0],
            (10**6, text, None),
            (10**6 + 1, f"{text} more", lang),
            (None, text, lang),
        ],
        [(10**6 + 2, " ".join([*sorted(words), benchmark_text]), lang)],
        [],
    ]
    clean_rows.append((10**6 + 3, " ".join(words[::-1] * 100), None))
    rows = clean_rows + [
        row for dropped_rows in dropped_by_stage for row in dropped_rows
    ]
    docs_df = create_df(spark, rows, DOCUMENT_SCHEMA).select(
        "*", *(F.lit("own").alias(c) for c in CONFLICTING_COLUMNS)
    )
    for (name, transform), dropped_rows in zip(
        corpus_pipeline.STAGES, dropped_by_stage, strict=True
    ):
        result_df = stage(transform(spark, docs_df, str(corpus)))
        for row in dropped_rows:
            rows.remove(row)
        output_rows = collect_sorted_by_id(result_df)
        assert sorted(repr(row["doc_id"]) for row in output_rows) == sorted(
            repr(row[0]) for row in rows
        )
        if dropped_rows:
            assert result_df.dtypes == docs_df.dtypes, name
            assert {
                row[column] for row in output_rows for column in CONFLICTING_COLUMNS
            } == {"own"}
        docs_df = result_df
    assert all(row["lossless"] and row["ids"] for row in output_rows)


@pytest.mark.parametrize("name, apply", corpus_pipeline.STAGES)
def test_each_stage_handles_empty_input_and_nulls(spark, corpus, name, apply):
    assert not apply(
        spark, create_df(spark, [], DOCUMENT_SCHEMA), str(corpus)
    ).collect()
    docs_df = create_df(
        spark, [(1, None), (2, ""), (3, "no label"), (None, None)], DOCUMENT_SCHEMA
    )
    output_ids = [
        row["doc_id"]
        for row in collect_sorted_by_id(apply(spark, docs_df, str(corpus)))
    ]
    assert output_ids == ([3] if name == "language_id" else [1, 2, 3, None])


def test_pipeline_retains_most_documents_and_removes_duplicates(spark, corpus):
    texts = {
        row["doc_id"]: row["text"] for row in read_parquet_rows(corpus, "documents")
    }
    tables_before = list_staged_tables(spark)
    output_texts = [
        texts[row["doc_id"]]
        for row in collect_sorted_by_id(corpus_pipeline.run(spark, str(corpus)))
    ]
    assert (
        0.8 * len(texts)
        < len(output_texts)
        == len(set(output_texts))
        < len(set(texts.values()))
    )
    assert len(list_staged_tables(spark) - tables_before) == 1
