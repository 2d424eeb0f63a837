from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from millrace.operators.metrics import (
    MetricsError,
    MetricsModel,
    ParentRelationship,
    Table,
    count,
    column_dimensions,
    total,
)
from millrace.plans.manufacturing import governed, overview
from millrace.plans.manufacturing.tables import build_manufacturing_model
from millrace.plans.supply_chain.model import build_supply_chain_model
from millrace.sources.literals import create_dataframe
from tests.support import (
    assert_matches_sql,
    create_duckdb_views,
    get_executed_plan,
    collect_sorted_rows,
    make_source,
)


@pytest.fixture(scope="module")
def model(spark):
    shipments = [
        {"fulfillment_id": 1, "carrier": "rail"},
        {"fulfillment_id": 2, "carrier": "road"},
    ]
    orders = [
        {"order_id": 1, "sales_region": "North", "shipments": shipments},
        {"order_id": 2, "sales_region": "South"},
    ]
    lines = [
        {"order_id": order_id, "total_amount": Decimal(10)}
        for order_id in (1, 1, 1, 9, None)
    ]
    return build_supply_chain_model(
        spark, make_source(spark, sales_orders=orders, order_lines=lines)
    )


def test_order_lines_and_shipments_do_not_fan_out(model):
    result = model.query(
        ["sales_region"], ["total_orders", "total_revenue", "total_fulfillments"]
    )
    assert collect_sorted_rows(result) == [
        (None, 0, 20, 0),
        ("North", 1, 30, 2),
        ("South", 1, None, 0),
    ]


def test_orphan_rows_can_be_excluded(model):
    assert collect_sorted_rows(model.query([], ["total_revenue"])) == [(50,)]
    assert collect_sorted_rows(model.query([], ["total_revenue"], orphans=False)) == [
        (30,)
    ]


@pytest.mark.parametrize(
    ("dimensions", "metrics", "reason"),
    [
        (["carrier"], ["total_revenue"], "cannot be reached"),
        (["category"], ["total_orders"], "cannot be reached"),
        (["colour"], ["total_orders"], "Unknown dimension"),
        (["channel"], ["profit"], "Unknown metric"),
        (["channel"], [], "at least one metric"),
    ],
)
def test_invalid_queries_raise_metrics_error(model, dimensions, metrics, reason):
    with pytest.raises(MetricsError, match=reason):
        model.query(dimensions, metrics)


def test_dimensions_resolve_through_multi_hop_joins(spark):
    def make_table(rows, schema, **kwargs):
        return Table(create_dataframe(spark, rows, schema), **kwargs)

    model = MetricsModel(
        regions=make_table(
            [(1, "North")],
            "region_id int, region string",
            dimensions=column_dimensions("region"),
        ),
        shops=make_table(
            [(7, 1), (8, 2)],
            "shop int, region_id int",
            parent=ParentRelationship("regions", "region_id"),
            metrics={"shops": count()},
        ),
        sales=make_table(
            [(7, 5), (7, 6), (8, 1)],
            "shop int, units int",
            parent=ParentRelationship("shops", "shop"),
            metrics={"sold": total("units")},
        ),
    )
    assert collect_sorted_rows(model.query(["region"], ["shops", "sold"])) == [
        (None, 1, 1),
        ("North", 1, 11),
    ]


def test_filters_on_dimensions_and_on_metrics(spark, sample_dir):
    result = build_supply_chain_model(spark, sample_dir).query(
        ["category"],
        ["total_revenue"],
        where={
            "channel": ["web"],
            "order_date": lambda order_date: order_date >= "2026-01-01",
        },
        having="total_revenue > 100000",
    )
    expected = """
        SELECT category, sum(total_amount) AS total_revenue FROM order_lines JOIN sales_orders USING (order_id)
        WHERE channel = 'web' AND order_date >= '2026-01-01' GROUP BY 1 HAVING total_revenue > 100000"""
    assert_matches_sql(result, create_duckdb_views(sample_dir), expected)


def test_query_avoids_unnecessary_joins(spark, sample_dir):
    model = build_supply_chain_model(spark, sample_dir)
    assert "Join" not in get_executed_plan(model.query(["category"], ["total_revenue"]))
    assert "Join" not in get_executed_plan(
        model.query(["sales_region", "carrier"], ["total_shipping_cost"])
    )


def test_unrelated_tables_combine_on_shared_dimension(spark, messy_dir):
    model = build_manufacturing_model(spark, messy_dir)
    combined_df = model.query(
        ["plant_id"], ["throughput", "order_count", "open_issue_count"]
    )
    order_count_df = model.query(["plant_id"], ["order_count"])
    assert collect_sorted_rows(
        combined_df.filter("order_count > 0"), "plant_id", "order_count"
    ) == collect_sorted_rows(order_count_df)


@pytest.mark.parametrize(
    ("user", "role", "plants"),
    [
        ("a@plants.example", "VIEWER", {"P1", "P2"}),
        ("nobody", "VIEWER", set()),
        ("x", "SYSADMIN", {"P1", "P2", "p1", "", "P9"}),
    ],
)
def test_plant_dashboard_respects_row_level_security(
    spark, messy_dir, user, role, plants
):
    dashboard = overview.plant_dashboard(
        spark, governed.get_visible_tables(spark, messy_dir, user, role)
    )
    unrestricted = overview.plant_dashboard(spark, messy_dir).filter(
        F.col("plant_id").isin(plants)
    )
    assert {plant for (plant,) in collect_sorted_rows(dashboard, "plant_id")} == plants
    assert collect_sorted_rows(
        dashboard, "plant_id", "open_issues"
    ) == collect_sorted_rows(unrestricted, "plant_id", "open_issues")
