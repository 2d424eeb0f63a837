import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from millrace.llm import queries
from millrace.llm.documents import read_table
from millrace.llm.sharding import (
    assign_shards,
    best_fit_decreasing,
    pack_balanced_shards,
    write_shards,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
)
from tests.support import collect_sorted_rows

SIZES = st.lists(st.integers(1, 60), max_size=60)


@given(sizes=SIZES, capacity=st.integers(1, 100))
def test_best_fit_decreasing_matches_naive_implementation(sizes, capacity):
    free_space, expected = [], Counter()
    for size in sorted(sizes, reverse=True):
        if max(free_space, default=0) < size:
            free_space.append(max(capacity, size))
        shard = min(
            (remaining, shard)
            for shard, remaining in enumerate(free_space)
            if remaining >= size
        )[1]
        free_space[shard] -= size
        expected[size, shard] += 1
    assert {
        (run.size, run.shard): run.groups
        for run in best_fit_decreasing(Counter(sizes), capacity)
    } == expected


@given(sizes=SIZES, num_shards=st.integers(1, 20))
def test_balanced_packing_assigns_all_groups_within_shard_count(sizes, num_shards):
    runs = pack_balanced_shards(Counter(sizes), num_shards)
    assert sorted(run.size for run in runs for _ in range(run.groups)) == sorted(sizes)
    assert all(run.shard < num_shards for run in runs)


def test_manifest_is_balanced_and_colocates_duplicate_texts(spark, sample_dir):
    texts = dict(
        collect_sorted_rows(
            read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    manifest = queries.shard_manifest(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in manifest) == sorted(texts)
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    shard_by_text = {}
    for row in manifest:
        text = texts[row.doc_id].encode()
        assert (row.size, row.text_crc32, row.law, row.grown_shard) == (
            len(text) + 1,
            zlib.crc32(text),
            "bytes",
            None,
        )
        assert shard_by_text.setdefault(text, row.shard) == row.shard
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert sorted(shard_sizes) == list(range(16)) and max(
        shard_sizes.values()
    ) < 1.01 * min(shard_sizes.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_skewed_group_and_oversized_text_get_dedicated_shards(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "one"),
        (4, "one"),
        (50, "y" * 3_000_000),
    ]
    rows += [(doc_id, generate_text(0, 200)) for doc_id in range(100, 1100)]
    rows += [
        (doc_id, generate_text(doc_id, doc_id % 90 + 5)) for doc_id in range(2000, 2400)
    ]
    manifest = assign_shards(documents(spark, rows), shards=5).collect()
    assert Counter(row.doc_id for row in manifest) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert [row.doc_id for row in manifest if row.shard == 0] == [50]
    assert {row.doc_id: row.slot for row in manifest if row.shard == 1} == {
        100 + slot: slot for slot in range(1000)
    }
    shard_sizes = [
        sum(row.size for row in manifest if row.shard == shard) for shard in (2, 3, 4)
    ]
    assert max(shard_sizes) < 1.01 * min(shard_sizes)
    assert (
        len(
            {
                (row.shard, row.size, row.text_crc32)
                for row in manifest
                if row.doc_id in (0, 1)
            }
        )
        == 1
    )


def test_written_shards_match_manifest_and_respect_capacity(spark, tmp_path):
    docs = documents(
        spark,
        enumerate(
            letter * length for letter, length in zip("abcdef", [5, 4, 4, 3, 6, 2])
        ),
    )
    write_shards(
        docs.selectExpr("*", "'old' AS shard"), str(tmp_path / "shards"), capacity=10
    )
    written = []
    for shard in range(3):
        for file in sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet")):
            table = pq.ParquetFile(file).read()
            assert table.column_names == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
            written += [(shard, doc_id) for doc_id in table["doc_id"].to_pylist()]
    manifest = collect_sorted_rows(
        assign_shards(docs, capacity=10), "shard", "slot", "doc_id"
    )
    assert (
        written == [(shard, doc_id) for shard, _, doc_id in manifest]
        and len(written) == 6
    )


def test_handles_empty_input_and_rejects_conflicting_arguments(spark):
    assert assign_shards(documents(spark, []), shards=16).count() == 0
    with pytest.raises(ValueError, match="either"):
        assign_shards(documents(spark, []), shards=2, capacity=5)
