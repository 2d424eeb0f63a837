import itertools
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.sources.csv_files import read_csv, write_csv
from millrace.sources.dated import DatePartitionedTable
from millrace.sources.documents import write_documents
from millrace.sources.files import list_files
from millrace.sources.literals import create_dataframe
from millrace.sources.stored import StoredTable
from millrace.sources.workspace import materialize, create_scratch_folder
from tests.support import collect_sorted_rows


def make_key_value_df(spark, *rows):
    return create_dataframe(spark, rows, "key string, value int")


def test_replace_and_append(spark, out_dir):
    table = StoredTable(spark, out_dir)
    assert not table.exists()
    table.replace(make_key_value_df(spark, ("gone", 0)))
    table.replace(make_key_value_df(spark, ("a", 1), ("a", 2), ("b", 3), (None, 4)))
    snapshot_df = table.read()
    table.append(make_key_value_df(spark, ("a", 9)))
    table.append_missing(
        make_key_value_df(spark, ("b", 10), (None, 11), ("d", 12)), ["key"]
    )

    assert collect_sorted_rows(StoredTable(spark, out_dir).read()) == [
        (None, 4),
        ("a", 1),
        ("a", 2),
        ("a", 9),
        ("b", 3),
        ("d", 12),
    ]
    assert snapshot_df.count() == 4


def test_failed_write_preserves_existing_table(spark, out_dir):
    table = StoredTable(spark, out_dir)
    table.replace(spark.range(3))
    failing_df = spark.range(100, numPartitions=4).select(
        F.when(F.col("id") < 90, F.col("id")).otherwise(F.raise_error("stop"))
    )
    with pytest.raises(Exception, match="stop"):
        table.replace(failing_df.toDF("id"))
    assert collect_sorted_rows(table.read()) == [(0,), (1,), (2,)]
    table.replace(table.read().filter("id > 0"))
    assert collect_sorted_rows(table.read()) == [(1,), (2,)]


def test_labelled_append_is_idempotent(spark, out_dir):
    table = StoredTable(spark, out_dir)
    table.append(make_key_value_df(spark, ("a", 1)), "batch-1")
    assert (
        collect_sorted_rows(table.append(make_key_value_df(spark, ("b", 2)), "batch-1"))
        == collect_sorted_rows(table.read())
        == [("a", 1)]
    )
    with pytest.raises(ValueError, match="label"):
        table.append(make_key_value_df(spark), "../elsewhere")


def test_date_partitioned_table_reads_only_requested_partitions(spark, out_dir):
    table = DatePartitionedTable(spark, out_dir, "value int, day date")
    days = [date(2026, 6, day) for day in (1, 2, 3)]
    assert table.read().isEmpty()
    table.append(create_dataframe(spark, zip(days, (1, 2)), "day date, value int"))
    assert collect_sorted_rows(table.read()) == [(1, days[0]), (2, days[1])]
    assert (
        collect_sorted_rows(table.read(days[1:])) == [(2, days[1])]
        and len(table.read(days[1:]).inputFiles()) == 1
    )


def test_materialize_writes_under_checkpoint_dir(spark, tmp_path):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or ""
    assert checkpoint_dir in materialize(spark.range(3), "test").inputFiles()[0]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "test")


EDGE_CASE_TEXT = st.none() | st.text(st.sampled_from('",\\N\r\n \t#\0é🙂﻿')) | st.text()


@hypothesis_settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.tuples(EDGE_CASE_TEXT, EDGE_CASE_TEXT), min_size=40))
def test_csv_round_trips_arbitrary_text(spark, tmp_path_factory, texts):
    df = create_dataframe(
        spark,
        [*texts, ("\\N", "\\\\N"), (None, None), ("", ""), ("a", "b")],
        "a string, b string",
    )
    csv_dir = str(tmp_path_factory.mktemp("csv") / "files")
    write_csv(df, csv_dir)
    assert collect_sorted_rows(
        read_csv(spark, csv_dir, df.schema)
    ) == collect_sorted_rows(df)


def test_csv_round_trips_all_short_special_character_sequences(spark, out_dir):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in itertools.product('",\\N\r\n \0', repeat=length)
    ]
    df = create_dataframe(spark, zip(texts, reversed(texts)), "a string, b string")
    write_csv(df, out_dir)
    assert collect_sorted_rows(
        read_csv(spark, out_dir, df.schema)
    ) == collect_sorted_rows(df)


def test_csv_writes_headers_and_reads_columns_by_position(spark, out_dir):
    values = (
        1,
        Decimal("-0.50"),
        date(2026, 1, 2),
        datetime(2026, 3, 8, 2, 30, 0, 1),
        True,
        'say "hi"',
    )
    types = ("bigint", "decimal(5,2)", "date", "timestamp_ntz", "boolean", "string")

    def make_schema(prefix):
        return ", ".join(
            f"{prefix}{i} {data_type}" for i, data_type in enumerate(types)
        )

    write_csv(
        create_dataframe(spark, [values] * 3, make_schema("c")).coalesce(1),
        out_dir,
        rows_per_file=2,
    )
    files = sorted(Path(out_dir).glob("*.csv"))
    assert files[1].read_text().splitlines() == [
        '"c0","c1","c2","c3","c4","c5"',
        '"1","-0.50","2026-01-02","2026-03-08 02:30:00.000001","true","say ""hi"""',
    ]
    assert collect_sorted_rows(list_files(spark, out_dir, "*.csv")) == [
        (file.name, file.stat().st_size) for file in files
    ]
    assert (
        collect_sorted_rows(read_csv(spark, out_dir, make_schema("other")))
        == [values] * 3
    )


@pytest.mark.parametrize("line", ['"seven","Acme"', '"7","\\N"', '"7"'])
def test_read_csv_fails_on_malformed_or_missing_value(spark, tmp_path, line):
    (tmp_path / "orders.csv").write_text(f'"id","name"\n{line}\n')
    with pytest.raises(Exception, match="FAILED_READ_FILE|name is required"):
        read_csv(
            spark, str(tmp_path), "id bigint, name string", required=["name"]
        ).collect()


def test_documents_are_written_verbatim_and_overwritten(spark, tmp_path):
    documents_dir = tmp_path / "with space"
    for text in ("a much longer first version", 'é\r\n"x"'):
        write_documents(
            create_dataframe(
                spark, [("a.html", text), ("b.gz", None)], "n string, t string"
            ),
            "n",
            "t",
            str(documents_dir),
        )
    assert {file.name: file.read_bytes() for file in documents_dir.iterdir()} == {
        "a.html": 'é\r\n"x"'.encode(),
        "b.gz": b"",
    }


def test_write_documents_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="plain file names"):
        write_documents(
            create_dataframe(spark, [("../a", "x")], "n string, t string"),
            "n",
            "t",
            str(tmp_path / "documents"),
        )
    assert not (tmp_path / "a").exists()
