from datetime import datetime
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.operators import search
from millrace.operators.embedding import fit_word_vectors, load_embedder
from millrace.operators.neighbours import VectorIndex
from millrace.operators.ranking import top_per_group
from millrace.plans.notes import keyword_search, semantic_search
from millrace.plans.revenue.directory import contact_directory_search
from millrace.plans.revenue.sql import CONTACT_DIRECTORY_SEARCH
from millrace.sources.literals import create_dataframe
from millrace.sources.raw import read_raw
from tests.support import (
    assert_matches_sql,
    create_duckdb_views,
    run_cases_concurrently,
    collect_sorted_rows,
    make_source,
    write_tables,
)


def make_queries(spark, *texts):
    return create_dataframe(spark, [(text,) for text in texts], "query_text string")


def make_notes_source(spark, *texts):
    order = {
        "customer_name": "Acme",
        "sales_region": "North",
        "status": "shipped",
        "priority": "rush",
    }
    notes = [[{"note_type": "issue", "note_content": text}] for text in texts]
    return make_source(
        spark,
        sales_orders=[
            {"order_id": key, "notes": note, **order} for key, note in enumerate(notes)
        ],
    )


def test_stored_index_is_reused_until_rebuilt(spark, out_dir):
    keyword_search.note_search_index(
        spark, make_notes_source(spark, "dent", "rust"), out_dir
    )
    updated_source = make_notes_source(spark, "rust")
    query = make_queries(spark, "rust")
    assert collect_sorted_rows(
        keyword_search.note_search(
            spark, updated_source, query, out_dir, rebuild=False
        ),
        "order_id",
    ) == [(1,)]
    assert collect_sorted_rows(
        keyword_search.note_search(spark, updated_source, query, out_dir), "order_id"
    ) == [(0,)]


def test_long_notes_are_indexed_without_truncation(spark):
    source = make_notes_source(spark, "filler words " * 20_000 + "needle", "hay")
    assert collect_sorted_rows(
        keyword_search.note_search(spark, source, make_queries(spark, "needle")),
        "order_id",
    ) == [(0,)]


@pytest.mark.parametrize(
    "limits", [{}, {"where": "note_type = 'escalation'", "per": ["sales_region"]}]
)
def test_large_query_batch_optimization_preserves_results(
    spark, data_dir, monkeypatch, limits
):
    index = keyword_search.note_index(spark, data_dir)
    queries = spark.read.parquet(f"{data_dir}/agent_runs.parquet").selectExpr(
        "input_query AS query_text"
    )

    def run_search(term_threshold):
        monkeypatch.setattr(search, "FEW_TERMS", term_threshold)
        return collect_sorted_rows(
            index.search(queries, 3, **limits),
            "query_text",
            "result_rank",
            *keyword_search.NOTE_KEYS,
        )

    assert run_search(term_threshold=-1) == run_search(term_threshold=100_000)


def test_directory_search_prunes_candidates_for_common_names(
    spark, tmp_path, monkeypatch
):
    # Synthetic contacts: each first name and each last name is shared by 40 of them.
    names = [(f"first{i % 60}", f"last{(i % 60 + i // 60) % 60}") for i in range(2400)]
    contacts = [
        {"first_name": first, "last_name": last, "email": "desk@shop.example"}
        for first, last in names
    ]
    accounts = [
        {"account_id": f"A{key}", "contacts": [contact]}
        for key, contact in enumerate(contacts)
    ]
    questions = [{"input_query": f"Who is {first} {last}?"} for first, last in names]
    input_dir = write_tables(
        tmp_path, {"crm_accounts": accounts, "agent_runs": questions}
    )
    candidate_counts = []

    def count_and_rank(df, *args):
        candidate_counts.append(df.count())
        return top_per_group(df, *args)

    monkeypatch.setattr(search, "top_per_group", count_and_rank)
    assert_matches_sql(
        contact_directory_search(spark, input_dir),
        create_duckdb_views(input_dir),
        CONTACT_DIRECTORY_SEARCH,
    )
    assert 0 < sum(candidate_counts) < 10 * (len(contacts) + len(questions))


@pytest.mark.parametrize("limits", [{}, {"where": "key % 4 > 0", "per": ["shelf"]}])
def test_ranking_of_mixed_length_documents_matches_exhaustive_scoring(
    spark, out_dir, monkeypatch, limits
):
    rng = np.random.default_rng(0)
    words = [f"w{i}" for i in range(80)]
    weights = 1 / np.arange(1, 81)

    def generate_texts(count):
        sizes = rng.integers(2 * search.SHORT_DOCUMENT, size=count)
        return [
            " ".join(rng.choice(words, size, p=weights / weights.sum()))
            for size in sizes
        ]

    documents = [
        (key % 290, ("a", "b", None)[key % 290 % 3], text)
        for key, text in enumerate(generate_texts(300))
    ]
    index = search.SearchIndex(spark, out_dir, ["key"])
    index.rebuild(
        create_dataframe(spark, documents, "key int, shelf string, text string")
    )
    queries = make_queries(
        spark, *generate_texts(60), " ".join(words), "unheard of", None
    )

    def run_search(term_threshold):
        monkeypatch.setattr(search, "FEW_TERMS", term_threshold)
        results = index.search(queries, 3, **limits).withColumn(
            "score", F.round("score", 9)
        )
        return collect_sorted_rows(results, *sorted(results.columns))

    assert run_search(term_threshold=-1) == run_search(term_threshold=100_000) != []


def random_unit_vectors(count, seed):
    rng = np.random.default_rng(seed)
    vectors = np.eye(8)[rng.integers(8, size=count)] + 0.3 * rng.standard_normal(
        (count, 8)
    )
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def make_vector_table(spark, vectors, key):
    return create_dataframe(
        spark,
        [*enumerate(vectors.tolist()), (-1, None)],
        f"{key} int, vector array<float>",
    )


@pytest.mark.parametrize(
    ("items", "block_rows"), [(600, 20_000), (600, 25), (2, 25), (0, 25)]
)
def test_vector_search_probing_all_cells_matches_brute_force(
    spark, out_dir, items, block_rows
):
    queries = random_unit_vectors(60, seed=0)
    item_vectors = random_unit_vectors(items, seed=1)
    item_vectors[::3] = queries[0]
    similarities = (queries.astype(float) @ item_vectors.astype(float).T).round(6)
    expected = [
        (query, rank, item)
        for query, row in enumerate(similarities)
        for rank, item in enumerate(np.argsort(-row, kind="stable")[:3], 1)
    ]
    index = VectorIndex(spark, out_dir, block_rows)
    index.build(make_vector_table(spark, item_vectors, "item"))
    results = index.search(make_vector_table(spark, queries, "query"), 3, probes=100)
    unmatched = [
        (query, None, None) for query in range(-1, 0 if items else len(queries))
    ]
    assert (
        collect_sorted_rows(results, "query", "result_rank", "item")
        == unmatched + expected
    )


def test_comparison_count_stays_bounded_as_index_grows(spark, tmp_path):
    def count_comparisons(item_count):
        index = VectorIndex(spark, str(tmp_path / str(item_count)))
        index.build(
            make_vector_table(spark, random_unit_vectors(item_count, seed=1), "item")
        )
        index.search(
            make_vector_table(spark, random_unit_vectors(50, seed=0), "query"),
            3,
            probes=4,
        ).collect()
        return index.compared.value

    assert 0 < count_comparisons(40_000) < 1.3 * count_comparisons(4_000)


def test_stored_note_index_has_high_recall_and_finds_rare_words(
    spark, large_sample_dir, out_dir
):
    rare_words_df = make_notes_source(spark, "zyxxo quorvat 918273")[
        "sales_orders"
    ].withColumn("order_id", F.lit(-1).cast("long"))
    source = {
        name: read_raw(spark, large_sample_dir, name)
        for name in ("sales_orders", "agent_runs")
    }
    source["sales_orders"] = source["sales_orders"].union(rare_words_df)
    results = semantic_search.note_search_semantic(
        spark, source, out_dir=out_dir
    ).dropna(subset="similarity")

    embed = load_embedder(spark.read.parquet(f"{out_dir}/note_vectors/1/words"))
    note_vectors = (
        keyword_search.get_order_notes(spark, source)
        .select(embed(F.col("note_content")).alias("vector"))
        .dropna()
    )
    note_vectors = np.stack(note_vectors.toPandas().vector)
    query_scores = (
        results.groupBy("query_text")
        .agg(F.collect_list("similarity"))
        .withColumn("vector", embed("query_text"))
    )
    in_exact_top_k = [
        scores >= np.partition(note_vectors @ vector, -3)[-3] - 1e-5
        for _, scores, vector in query_scores.toPandas().values
    ]
    assert np.mean(in_exact_top_k) >= 0.9

    query = make_queries(spark, "Quorvat, zyxxo: 918273?")
    reused_index_results = semantic_search.note_search_semantic(
        spark, source, query, 1, out_dir=out_dir, rebuild=False
    )
    assert collect_sorted_rows(reused_index_results, "order_id", "similarity") == [
        (-1, 1.0)
    ]
    assert [build.name for build in Path(out_dir, "note_vectors").iterdir()] == ["1"]


def test_search_learns_synonyms_from_relevance_labels(spark):
    question_rows = [
        ("lorry", "a", 1),
        ("bill", "b", 1),
        ("Lorry?", "a", 20),
        ("bill", "a", 20),
        ("bill", "unmarked", 20),
    ]
    questions = [
        {
            "question_id": key,
            "question_text": text,
            "need_code": need_code,
            "asked_at": datetime(2026, 6, day),
        }
        for key, (text, need_code, day) in enumerate(question_rows)
    ]
    label_rows = [(0, 0, True), (1, 1, True), (1, 0, False)]
    labels = [
        {"question_id": key, "order_id": order_id, "note_no": 1, "relevant": relevant}
        for key, order_id, relevant in label_rows
    ]
    source = make_source(spark, note_questions=questions, note_marks=labels)
    source["sales_orders"] = make_notes_source(spark, "truck late", "invoice wrong")[
        "sales_orders"
    ]
    assert collect_sorted_rows(
        semantic_search.note_search_quality(spark, source, k=1, dimensions=2)
    ) == [(None, 2, 0.5, 0.5)]


def test_most_held_out_questions_retrieve_a_relevant_note(
    spark, sample_dir, messy_dir, empty_dir
):
    def check_hit_rates(session, input_dir):
        hit_rates = dict(
            collect_sorted_rows(
                semantic_search.note_search_quality(session, input_dir),
                "question_kind",
                "hit_rate",
            )
        )
        assert all(0 <= rate <= 1 for rate in hit_rates.values())
        assert (
            input_dir != sample_dir
            or min(hit_rates["quoted"], hit_rates["reworded"]) > 0.5
        )

    run_cases_concurrently(spark, check_hit_rates, [sample_dir, messy_dir, empty_dir])


def test_semantic_search_finds_notes_without_term_overlap(spark):
    transport = ["truck late", "late delayed", "delayed truck", "truck late delayed"]
    billing = ["invoice wrong", "wrong price", "price invoice", "invoice wrong price"]
    source = make_notes_source(
        spark, "delayed", "price", *transport, *billing, "", None
    )
    notes = keyword_search.get_order_notes(spark, source)
    embedder = load_embedder(
        fit_word_vectors(notes, "note_content", dimensions=2, passes=8)
    )
    results = semantic_search.note_search_semantic(
        spark,
        source,
        make_queries(spark, "Is the truck late?", "unheard of"),
        5,
        embedder,
    )
    assert collect_sorted_rows(results, "query_text", "note_content") == [
        *(("Is the truck late?", text) for text in sorted(["delayed", *transport])),
        ("unheard of", None),
    ]


def test_semantic_search_output_includes_every_query(spark, data_dir):
    results = semantic_search.note_search_semantic(spark, data_dir)
    queries = (
        spark.read.parquet(f"{data_dir}/agent_runs.parquet")
        .select("input_query")
        .distinct()
    )
    ranks_by_query = dict(
        collect_sorted_rows(
            results.groupBy("query_text").agg(
                F.sort_array(F.collect_list("result_rank"))
            )
        )
    )
    assert sorted(ranks_by_query) == [text for (text,) in collect_sorted_rows(queries)]
    assert all(ranks in ([], [1, 2, 3]) for ranks in ranks_by_query.values())
