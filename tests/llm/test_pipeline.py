"""End-to-end tests for the five-stage corpus pipeline."""

import corpus_pipeline
from finishline.session import create_small_dataframe
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    sort_rows,
    mutate_text,
    generate_prose,
    collect_sorted_tuples,
)

QUESTION = generate_prose(77, 20)


def write_tables(spark, data_dir, rows):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    create_small_dataframe(
        spark, [(1, QUESTION)], "item_id bigint, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_drops_exactly_the_expected_rows(spark, tmp_path, workspace):
    clean_rows = [
        (100 + n, generate_prose(100 + n, 150, lang), lang, lang)
        for n, lang in enumerate(list(SYLLABLES) * 20)
    ]
    clean_rows += [EDGE_CASE_ROWS[idx] for idx in (3, 5, 7, 9, 14)]
    rows_to_drop = {
        "language_id": [EDGE_CASE_ROWS[idx] for idx in (0, 1, 2, 10)]
        + [(200, "12 34 !?")],
        "exact_dedup": [EDGE_CASE_ROWS[idx] for idx in (4, 6, 8)]
        + [(201, clean_rows[0][1])],
        "near_dedup": [
            (202, mutate_text(clean_rows[3][1], 1, 2)),
            (203, clean_rows[6][1].upper()),
        ],
        "decontamination": [(204, f"{generate_prose(78, 40)} {QUESTION}")],
    }
    data_dir = write_tables(
        spark, tmp_path / "tables", clean_rows + sum(rows_to_drop.values(), [])
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = workspace.write(name, stage(spark, docs, data_dir))
        del rows_to_drop[name]
        assert collect_sorted_tuples(docs, "*") == collect_sorted_tuples(
            documents(spark, clean_rows + sum(rows_to_drop.values(), [])), "*"
        )

    mixed = corpus_pipeline.mix_sources(spark, docs, data_dir)
    upsampled_rows = [row[:2] for row in clean_rows if row[3] != "books"]
    assert collect_sorted_tuples(
        mixed.filter("source IS DISTINCT FROM 'books'"), "doc_id", "text"
    ) == sort_rows(upsampled_rows * 3)


def test_pipeline_handles_empty_input(spark, tmp_path):
    mixed = corpus_pipeline.run(spark, write_tables(spark, tmp_path, []))
    assert mixed.isEmpty() and {"doc_id", "text", "position"} <= set(mixed.columns)
