"""Per-order HTML reports, rendered in a single job."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.defaults import AS_OF
from millrace.functions.lists import count_elements
from millrace.functions.numbers import coalesce_zero
from millrace.functions.text import (
    fill_template,
    escape_html,
    plain_text,
    template_fields,
)
from millrace.operators.ranking import concat_in_order
from millrace.plans.supply_chain.model import shipped_on_time
from millrace.sources.documents import write_documents
from millrace.sources.raw import Source, read_raw
from millrace.sources.stored import StoredTable
from millrace.sources.workspace import resolve_output_folder

# These orders need manual follow-up, so their reports are also exported as files.
URGENT_BACKORDER_FILTER = "status = 'backordered' AND priority = 'rush'"

NO_LINES_HTML = "<p>No line items found</p>"
NO_SHIPMENTS_HTML = "<p>No fulfillment data available</p>"
LINE_HEADINGS = ("Product", "Category", "Quantity", "Unit price", "Discount", "Amount")
LINE_ROW_TEMPLATE = (
    "<tr><td>{product_name}</td><td>{category}</td><td>{quantity}</td>"
    "<td>${unit_price}</td><td>{discount_pct}%</td><td>${total_amount}</td></tr>"
)
SHIPMENT_HEADINGS = (
    "Shipment",
    "Shipped on",
    "Warehouse",
    "Carrier",
    "Cost",
    "Days",
    "On time",
)
SHIPMENT_ROW_TEMPLATE = (
    "<tr><td>{fulfillment_id}</td><td>{ship_date}</td><td>{warehouse}</td><td>{carrier}</td>"
    "<td>${shipping_cost}</td><td>{days_to_ship}</td><td>{on_time}</td></tr>"
)
HEADER_TEMPLATE = (
    '<!DOCTYPE html><html lang="en"><head><meta charset="utf-8"><title>Order {order_id}</title></head><body>'
    "<h1>Order {order_id}: {customer_name}</h1><dl>"
    "<dt>Region</dt><dd>{sales_region}</dd><dt>Ordered</dt><dd>{order_date}</dd>"
    "<dt>Requested for</dt><dd>{requested_ship_date}</dd><dt>Status</dt><dd>{status}</dd>"
    "<dt>Priority</dt><dd>{priority}</dd><dt>Channel</dt><dd>{channel}</dd>"
    "<dt>Sales rep</dt><dd>{sales_rep}</dd></dl>"
)
BODY_TEMPLATE = "<h2>Lines</h2>{lines}{total}<h2>Shipments</h2>{shipments}<footer>As of {time}</footer></body></html>"


def order_reports(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    export_where: str | None = URGENT_BACKORDER_FILTER,
) -> DataFrame:
    """Write each order's report and file name to a table, and export files for orders matching ``export_where``."""
    output_dir = resolve_output_folder(spark, out_dir)
    orders_df = read_raw(spark, source, "sales_orders")
    rendered_df = render_reports(
        orders_df, read_raw(spark, source, "order_lines"), as_of
    )
    reports_df = StoredTable(spark, f"{output_dir}/order_reports").replace(rendered_df)
    if export_where:
        export_df = reports_df.join(
            orders_df.filter(export_where).select("order_id"), "order_id", "left_semi"
        )
        write_documents(
            export_df, "file_name", "html", f"{output_dir}/order_report_files"
        )
    return reports_df


def render_reports(
    orders_df: DataFrame, lines_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Return one report per order. Values are HTML-escaped, and nulls render as empty strings."""
    joined_df = orders_df.join(
        _render_line_rows(lines_df), "order_id", "left"
    ).withColumn("total_text", F.format_number("total", 2))
    sections = {
        "lines": _render_table(LINE_HEADINGS, F.col("rows"), NO_LINES_HTML),
        "total": plain_text(fill_template("<p>Order total: ${total_text}</p>")),
        "shipments": _render_table(
            SHIPMENT_HEADINGS, _render_shipment_rows(), NO_SHIPMENTS_HTML
        ),
        "time": F.lit(f"{as_of:%Y-%m-%d %H:%M:%S}"),
    }
    return joined_df.select(
        "order_id",
        fill_template(f"ORDER_{{order_id}}_{as_of:%Y-%m-%d_%H_%M}.html").alias(
            "file_name"
        ),
        coalesce_zero("lines").alias("line_count"),
        count_elements("shipments").cast("bigint").alias("shipment_count"),
        F.coalesce("rows", F.lit(NO_LINES_HTML)).alias("line_rows"),
        "total_text",
        F.concat(
            _render_html(HEADER_TEMPLATE, orders_df),
            fill_template(BODY_TEMPLATE, sections.get),
        ).alias("html"),
    )


def _render_line_rows(lines_df: DataFrame) -> DataFrame:
    """Return each order's ``lines``, ``total`` and HTML ``rows``. Repartitions first to avoid shuffling large HTML."""
    lines_df = lines_df.filter(F.isnotnull("order_id")).select(
        "order_id", "line_item_id", *template_fields(LINE_ROW_TEMPLATE)
    )
    rendered_df = lines_df.repartition("order_id").withColumn(
        "row", _render_html(LINE_ROW_TEMPLATE, lines_df)
    )
    per_order_df = rendered_df.groupBy("order_id").agg(
        F.count("*").alias("lines"),
        F.sum("total_amount").alias("total"),
        concat_in_order("row", ["line_item_id"]).alias("rows"),
    )
    # Force a sort-merge join: Spark estimates every string at a few bytes and would broadcast these long ones.
    return per_order_df.hint("merge")


def _render_html(template: str, df: DataFrame) -> Column:
    column_types = dict(df.dtypes)
    return fill_template(
        template,
        lambda name: (
            escape_html(name) if column_types[name] == "string" else plain_text(name)
        ),
    )


def _render_table(
    headings: tuple[str, ...], rows_html: Column, fallback_html: str
) -> Column:
    header_html = "".join(f"<th>{heading}</th>" for heading in headings)
    return F.coalesce(
        F.concat(F.lit(f"<table><tr>{header_html}</tr>"), rows_html, F.lit("</table>")),
        F.lit(fallback_html),
    )


def _render_shipment_rows() -> Column:
    """Render an order's shipments as HTML rows sorted by ``fulfillment_id``, nulls last; null if there are none."""

    def build_sortable_row(shipment: Column, index: Column) -> Column:
        on_time = shipped_on_time(shipment.ship_date)
        derived_fields = {
            "days_to_ship": F.datediff(shipment.ship_date, "order_date"),
            "on_time": F.when(on_time, "Yes").when(~on_time, "No"),
        }
        row_html = fill_template(
            SHIPMENT_ROW_TEMPLATE,
            lambda name: escape_html(derived_fields.get(name, shipment[name])),
        )
        return F.struct(
            shipment.fulfillment_id.isNull(),
            shipment.fulfillment_id,
            index,
            row_html.alias("row"),
        )

    rows_html = F.array_join(
        F.sort_array(F.transform("shipments", build_sortable_row))["row"], ""
    )
    return F.when(count_elements("shipments") > 0, rows_html)
