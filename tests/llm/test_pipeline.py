import corpus_pipeline
from millrace.llm.steps import store
from millrace.sources.literals import create_dataframe
from tests.llm.corpora import EDGE_CASE_TEXTS, write_corpus, documents, generate_text
from tests.support import collect_sorted_rows

LEAK = generate_text(100, 25)
PASSAGE = generate_text(101, 60)


def write_pipeline_input(spark, docs_df, tmp_path):
    create_dataframe(spark, [(0, LEAK)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return write_corpus(docs_df, tmp_path)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    rows = [
        (1, generate_text(1, 5000)),
        (2, generate_text(1, 5000)),
        (3, generate_text(1, 4999)),
        (4, f"{generate_text(4, 200)} {PASSAGE}"),
        (5, f"{PASSAGE} {generate_text(5, 200)}"),
        (6, f"{generate_text(6, 100)} {LEAK}"),
        (7, generate_text(7, 80)),
        (7, generate_text(7, 80)),
        (8, generate_text(8, 100_000)),
        (None, generate_text(9, 80)),
        *enumerate(EDGE_CASE_TEXTS, 20),
    ]
    docs_df = source_df = documents(spark, rows)
    input_dir = write_pipeline_input(spark, docs_df, tmp_path)
    doc_ids_by_stage = {}
    for stage_name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = store(stage(spark, docs_df, input_dir), stage_name)
        assert docs_df.dtypes == source_df.dtypes
        doc_ids_by_stage[stage_name] = [
            doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")
        ]

    assert doc_ids_by_stage == {
        "quality_rules": [None, 1, 2, 3, 4, 5, 6, 7, 7, 8],
        "simhash_near_dedup": [None, 1, 4, 5, 6, 7, 8],
        "substring_dedup": [None, 1, 4, 5, 6, 7, 8],
        "benchmark_decontamination": [None, 1, 4, 5, 7, 8],
    }
    assert set(collect_sorted_rows(docs_df, "doc_id", "text")) - set(rows) == {
        (5, generate_text(5, 200))
    }
    segments_df = corpus_pipeline.pack_sequences(spark, docs_df, input_dir)
    fully_packed_df = (
        segments_df.groupBy("doc_id", "doc_tokens")
        .sum("length")
        .filter("doc_tokens = `sum(length)`")
    )
    assert [
        doc_id for (doc_id,) in collect_sorted_rows(fully_packed_df, "doc_id")
    ] == doc_ids_by_stage["benchmark_decontamination"]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    segments_df = corpus_pipeline.run(
        spark, write_pipeline_input(spark, documents(spark, []), tmp_path)
    )
    assert segments_df.count() == 0 and "sequence_id" in segments_df.columns
