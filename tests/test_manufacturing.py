import logging
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.plans.manufacturing import materials, production, tables
from millrace.sources.raw import read_raw
from tests.support import (
    assert_matches_sql,
    create_duckdb_views,
    collect_sorted_rows,
    make_source,
)

COLUMNS = ("availability_pct", "performance_pct", "quality_pct", "good_units_produced")
OEE_CORNER_CASES = [
    (0.0, 0.0, 0.0, 1),
    (1.0, 0.0, 0.0, 3),
    (0.0, 1.0, 0.0, 4),
    (0.0, 0.0, 1.0, 0),
]


def fit(spark, *rows_by_day):
    rows = [
        {"production_date": date(2026, 1, day), **dict(zip(COLUMNS, row))}
        for day, day_rows in enumerate(rows_by_day, 1)
        for row in day_rows
    ]
    return production.linear_regression_eval(
        spark, make_source(spark, daily_production=rows)
    ).first()


@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir"])
def test_regression_matches_numpy_least_squares(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    finite_rows_sql = f"SELECT production_date, {', '.join(COLUMNS)} FROM daily_production WHERE isfinite({' + '.join(COLUMNS)})"
    rows = sorted(create_duckdb_views(data_dir).sql(finite_rows_sql).fetchall())
    split_date = next(
        row[0] for count, row in enumerate(rows, 1) if 5 * count >= 4 * len(rows)
    )
    train = np.array([(1, *row[1:]) for row in rows if row[0] <= split_date])
    test = np.array([(1, *row[1:]) for row in rows if row[0] > split_date])
    coefficients = np.linalg.lstsq(train[:, :-1], train[:, -1])[0]
    mse = np.mean((test[:, :-1] @ coefficients - test[:, -1]) ** 2)

    result = production.linear_regression_eval(spark, data_dir).first()
    assert result[:3] == (split_date, len(train), len(test))
    assert result[3:] == pytest.approx(
        [*coefficients, mse, 1 - mse / test[:, -1].var()], rel=1e-9
    )


def test_regression_returns_null_for_undefined_coefficients_and_metrics(spark):
    assert fit(spark, [(float("nan"), 1.0, 1.0, 1), (1.0, float("inf"), 1.0, 1)]) == (
        None,
        0,
        0,
        *[None] * 6,
    )
    assert fit(spark, OEE_CORNER_CASES)[1:] == pytest.approx(
        (4, 0, 1, 2, 3, -1, None, None)
    )
    assert fit(spark, OEE_CORNER_CASES, [(1.0, 1.0, 1.0, 7)])[1:] == pytest.approx(
        (4, 1, 1, 2, 3, -1, 4, None)
    )
    constant_feature_rows = [(a, b, 0.1, units) for a, b, _, units in OEE_CORNER_CASES]
    collinear_rows = [
        (a / 3, b / 7, a / 3 + b / 7, units) for a, b, _, units in OEE_CORNER_CASES
    ]
    for rows in (constant_feature_rows, collinear_rows, OEE_CORNER_CASES[:3]):
        assert fit(spark, rows * 5, OEE_CORNER_CASES[:1])[3:] == (None,) * 6


@pytest.mark.parametrize("constant", [0.1, 0.7, 0.9481])
def test_regression_detects_constant_feature_across_partitions(
    spark, sample_dir, constant
):
    df = (
        read_raw(spark, sample_dir, "daily_production")
        .withColumn("quality_pct", F.lit(constant))
        .repartition(7)
    )
    assert (
        production.linear_regression_eval(spark, {"daily_production": df}).first()[3:]
        == (None,) * 6
    )


def test_regression_logs_include_run_id(spark, messy_dir, caplog):
    with caplog.at_level(logging.INFO, "millrace"):
        production.linear_regression_eval(spark, messy_dir, run_id="nightly-7")
    assert len(caplog.messages) == 3 and all(
        "nightly-7" in message for message in caplog.messages
    )
    assert "mse=" in caplog.messages[-1]


def test_date_and_line_filters_apply_to_orders_but_not_materials(spark):
    short_materials = [{"qty_required": 2, "qty_on_hand": 1}]
    work_orders = [
        {
            "wo_id": line,
            "production_line": line,
            "due_date": date(2026, 8, 1),
            "materials": short_materials,
        }
        for line in "AB"
    ]
    result = materials.material_availability_check(
        spark, make_source(spark, work_orders=work_orders), datetime(2026, 8, 3), ["A"]
    )
    assert collect_sorted_rows(
        result, "target_date", "orders_due", "orders_at_risk", "shortages"
    ) == [(date(2026, 8, 3), 1, 1, 2)]


def test_plant_data_load_registers_oee_view(spark, messy_dir):
    tables.plant_data_load(spark, messy_dir)
    expected = "SELECT *, availability_pct * performance_pct * quality_pct AS oee FROM daily_production"
    assert_matches_sql(
        spark.sql("SELECT * FROM production_with_oee"),
        create_duckdb_views(messy_dir),
        expected,
    )


def test_high_volume_line_aggregates_all_orders_into_one_row(spark):
    work_orders_df = spark.range(200_000, numPartitions=8).selectExpr(
        "format_string('W%06d', id) AS wo_id",
        "'P' AS plant_id",
        "'L' AS production_line",
        "DATE '2026-07-06' AS due_date",
        "if(id < 50000, 'Available', 'Shortage') AS material_status",
    )
    [line] = materials.material_availability_by_line(
        spark, {"work_orders": work_orders_df}
    ).collect()
    assert (line.orders_due, line.orders_available, line.availability_pct) == (
        200_000,
        50_000,
        25,
    )
    assert line.due_orders.split(",") == [f"W{number:06d}" for number in range(200_000)]
