"""Tests that each pipeline stage drops exactly the bad rows injected for it. The toxic word is synthetic."""

import pytest
from pyspark.sql.functions import asc_nulls_first

import corpus_pipeline
from tests.llm.corpus import (
    to_row_multiset,
    make_documents_df,
    unpack_token_ids,
    reference_token_ids,
    generate_text,
    with_conflicting_columns,
)
from wardlens.llm import queries
from wardlens.sources.scratch import stage

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"
PASSAGE = generate_text(9000, 30)


def write_tables(spark, folder, docs, toxic=()) -> str:
    labels = [
        (doc_id, int(doc_id in toxic)) for doc_id, *_ in docs if doc_id and doc_id % 2
    ]
    tables = {
        "documents": with_conflicting_columns(
            make_documents_df(spark, docs, DOCUMENT_SCHEMA),
            "score",
            "rejected",
            "component_id",
        ),
        "labels": make_documents_df(spark, labels, "doc_id long, toxic int"),
        "benchmark": make_documents_df(
            spark, [(1, PASSAGE)] if docs else [], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    long_text = generate_text(1, 20_000)
    clean_rows = [
        (i, generate_text(i, 80, lang), lang)
        for i, lang in enumerate(["ka", "or", "zu"] * 100)
    ]
    clean_rows += [
        (None, generate_text(500), "ka"),
        (501, generate_text(501), None),
        (502, long_text, "ka"),
    ]
    bad_rows_by_stage = {
        "toxicity": [
            (i, f"{generate_text(i)} blärg {generate_text(-i, 5)}", "ka")
            for i in range(1000, 1060)
        ],
        "language_id": [
            (2000, None, "ka"),
            (2001, "", None),
            (2002, "1 2 3", "or"),
            (2003, "qwx yjq " * 30, None),
        ],
        "near_dedup": [
            clean_rows[3],
            (3001, clean_rows[6][1].upper(), "ka"),
            (3002, f"{long_text} kara", "ka"),
        ],
        "decontamination": [(4000, f"{generate_text(4000)} {PASSAGE}", "ka")],
    }
    all_rows = [
        row for rows in (clean_rows, *bad_rows_by_stage.values()) for row in rows
    ]
    folder = write_tables(spark, tmp_path, all_rows, toxic=range(1000, 1060))

    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    docs = queries.table(spark, folder, "documents")
    for name, stage_fn in filter_stages:
        filtered_df = stage(stage_fn(spark, docs, folder))
        assert filtered_df.dtypes == docs.dtypes and not to_row_multiset(
            filtered_df
        ) - to_row_multiset(docs)
        assert (
            sorted(
                row[:3]
                for row in (
                    to_row_multiset(docs) - to_row_multiset(filtered_df)
                ).elements()
            )
            == bad_rows_by_stage[name]
        )
        docs = filtered_df

    chunks = (
        pack(spark, docs, folder).orderBy(asc_nulls_first("doc_id"), "piece").collect()
    )
    sorted_rows = sorted(clean_rows, key=lambda row: -1 if row[0] is None else row[0])
    expected = [
        token
        for _, text, _ in sorted_rows
        for token in (*reference_token_ids(queries.PACKING_VOCABULARY, text), 1)
    ]
    assert [
        token for chunk in chunks for token in unpack_token_ids(chunk.ids)
    ] == expected


@pytest.mark.parametrize("docs", [[], [(None, None, None)] * 2])
def test_empty_or_all_null_input_produces_no_sequences(spark, tmp_path, docs):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, docs)).collect() == []
    )


def test_retains_most_sample_documents(spark, medium_folder):
    retained_ids_df = (
        corpus_pipeline.run(spark, medium_folder).select("doc_id").distinct()
    )
    docs = queries.table(spark, medium_folder, "documents").join(
        retained_ids_df, "doc_id"
    )
    assert 750 < docs.count() == docs.select("text").distinct().count() < 950
    assert (
        docs.join(queries.table(spark, medium_folder, "labels"), "doc_id")
        .filter("toxic = 1")
        .count()
        <= 3
    )


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, small_folder, tmp_path, monkeypatch
):
    def raise_interrupt(*args):
        raise KeyboardInterrupt

    first_stage, *_, last_stage = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [first_stage, (last_stage[0], raise_interrupt)]
    )
    with pytest.raises(KeyboardInterrupt):
        corpus_pipeline.run(spark, small_folder, str(tmp_path))
    monkeypatch.setattr(corpus_pipeline, "STAGES", [(first_stage[0], None), last_stage])
    assert corpus_pipeline.run(spark, small_folder, str(tmp_path)).count() > 150
