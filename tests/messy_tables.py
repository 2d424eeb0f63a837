"""Generate small raw tables of mostly edge-case values. All data, including the malformed text, is synthetic.

Values are sampled from short lists, so ties, shared keys, zero sums and boundary cases occur often. Only the ids
are reliable: they are never null, and rows with the same id are exact duplicates.
"""

from __future__ import annotations

import json
import random
from collections.abc import Callable
from datetime import date, datetime, timedelta
from decimal import Decimal

NOW = datetime(2026, 6, 30, 12)

TEXTS = [
    "",
    " ",
    "a",
    "A",
    "ab ",
    "x<y>&amp;z",
    'say "hi", ok',
    "\\N",
    "\\\\N",
    "c:\\",
    "two\r\nlines\n",
    "Größe",
    "ｚ",
    "🙂",
]
CUSTOMERS = [f"00{number}" for number in range(14)]
PLANTS = ["P1", "P2", "p1", "", "P9"]
LINES = ["L1", "L2", "l1", "", "🙂", "ｚ"]
TOOLS = ["finder", "reader", "writer", "Reader", ""]
PRIORITIES = [
    "P1-Critical",
    "P1-Critical",
    "P2-High",
    "P3-Standard",
    "P4-Low",
    "p1-critical",
    "P1",
]
TICKET_LINES = [
    "Subject: press",
    "The line is HALTED.",
    "> it was halted before",
    " > executive summary",
    "No injuries\r> penalty",
    "İnjured, exécutive",
    "See the catalog price",
    "Warranty for a defect",
    "late shipment, late SHIPMENT",
    "The Regulator called 24x7",
    "…",
    "",
]
NOTES = [
    "Shipping DELAYS again",
    "café dock",
    "urgent refund refund",
    "damaged packaging; credit",
    "",
    "de lay",
    "½ 梱包",
]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    return {
        **_make_revenue_tables(rng),
        **_make_trade_tables(rng),
        "order_feed": [
            _make_feed_row(rng, feed_id) for feed_id in rng.sample(range(900), 700)
        ],
        "daily_production": rng.with_copies(
            [_make_production_row(rng) for _ in range(400)]
        ),
        "work_orders": [_make_work_order(rng, number) for number in range(150)],
        "support_tickets": rng.with_copies(_make_ticket_versions(rng)),
        "agent_runs": rng.with_copies(
            [_make_trace(rng, trace_id) for trace_id in range(250)]
        ),
        "telemetry_records": rng.with_copies(
            [_record(rng, record_id) for record_id in range(2500)]
        ),
        "task_runs": rng.with_copies(
            [_make_task_run(rng, run_id) for run_id in range(80)]
        ),
        **_make_question_tables(rng),
    }


class _RandomDataGenerator(random.Random):
    def pick(self, values, null_rate: float = 0.15):
        return None if self.random() < null_rate else self.choice(list(values))

    def mostly(self, common_values, edge_cases, edge_case_rate: float = 0.1):
        return (
            self.pick(edge_cases, 0.3)
            if self.random() < edge_case_rate
            else self.choice(list(common_values))
        )

    def decimal(self, *literals: str) -> Decimal | None:
        return self.pick(map(Decimal, literals))

    def day(self, *iso_dates: str) -> date | None:
        return self.pick(map(date.fromisoformat, iso_dates))

    def some(self, factory: Callable[[], object], max_size: int = 3) -> list | None:
        count = self.pick(range(max_size + 1))
        return (
            None
            if count is None
            else [None if self.random() < 0.05 else factory() for _ in range(count)]
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 4)
        return self.sample(rows, len(rows))

    def json_text(self, document: dict, corruption_rate: float = 0.2) -> str | None:
        text = json.dumps(
            {key: value for key, value in document.items() if self.random() > 0.08}
        )
        corrupted_variants = [
            text[:-3],
            f"Sure: {text}",
            f"{text} Done.",
            f"{text}}}",
            f"{text},{text}",
            f"[{text}]",
            "7",
            "null",
            "",
        ]
        return self.mostly(
            [text, f" {text}\n"],
            [*corrupted_variants, text.replace('"', "'")],
            corruption_rate,
        )


def _make_revenue_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    dates = (
        "2025-11-30",
        "2025-12-31",
        "2026-01-01",
        "2026-01-31",
        "2026-02-14",
        "2026-03-31",
        "2026-04-01",
    )
    amounts = ("0", "100", "100", "110", "110.05", "90", "-100", "0.01", "2000")

    def make_master_code(code_type: str, code: str, scope: str) -> dict:
        return {
            "code_type": code_type,
            "code": code,
            "code_scope": scope,
            "label": rng.pick(TEXTS),
            "currency": rng.pick(["USD", "EUR"]),
            "material_type": rng.pick(["FERT", "ROH", "HALB", "fert"]),
            "material_group": rng.pick(TEXTS),
            "gross_weight": rng.decimal("0", "1.255"),
        }

    def make_contact() -> dict:
        emails = [
            "buying@cooperative.example",
            "Buying@cooperative.example",
            "buying@cooperative.example ",
        ]
        details = {
            field: rng.pick(TEXTS)
            for field in ("first_name", "last_name", "title", "phone")
        }
        return {
            "contact_id": rng.pick(["1", "10", "2", "🙂", "ｚ"], 0.3),
            "email": rng.pick(emails),
            **details,
        }

    def make_shipment() -> dict:
        return {
            "fulfillment_id": rng.pick(range(5)),
            "ship_date": rng.day(*dates),
            "warehouse": rng.pick(TEXTS[:4]),
            "shipping_cost": rng.decimal("0", "9.99", "-1"),
            "carrier": rng.pick(TEXTS),
        }

    lookups = {
        "country": [
            ("DE", "E"),
            ("DE", "D"),
            ("FR", "D"),
            ("US", "E"),
            ("JP", "E"),
            ("", "E"),
        ],
        "company": [("1000", "DE"), ("2000", "US"), ("2100", "US"), ("1000", "FR")],
        "material": [("01", "E"), ("01", "D"), ("02", "D"), ("03", "E"), ("", "E")],
        "plant_user": [
            ("a@plants.example", "P1"),
            ("a@plants.example", "P2"),
            ("b@plants.example", "P7"),
            ("c", ""),
        ],
    }
    return {
        "master_codes": [
            make_master_code(code_type, *entry)
            for code_type, entries in lookups.items()
            for entry in entries
        ],
        "erp_customers": [
            {
                "customer_number": number,
                "customer_name": rng.pick(TEXTS),
                "city": rng.pick(TEXTS),
                "country_code": rng.pick(["DE", "DE", "US", "FR", "JP", "de", ""]),
                "industry_code": rng.pick(["MACH", "TECH", "mach", ""]),
                "account_group": rng.pick(["ZDOM", "ZINT", "zdom"]),
            }
            for number in [*CUSTOMERS[:-2], "", "never-orders", "only-in-crm"]
        ],
        "crm_accounts": [
            {
                "account_id": f"A{number}",
                "account_name": rng.pick(TEXTS),
                "erp_link": rng.pick([*CUSTOMERS, "", " ", "1", "only-in-crm"], 0.3),
                "industry": rng.pick(TEXTS),
                "annual_revenue": rng.decimal("5", "1000000", "1000000.01"),
                "owner_name": rng.pick(TEXTS[:5]),
                "created_date": rng.day("2026-03-31", "2026-04-01", "2026-07-05"),
                "contacts": rng.some(make_contact, 4),
            }
            for number in range(60)
        ],
        "crm_opportunities": [
            {
                "opportunity_id": f"D{number}",
                "opportunity_name": rng.pick(TEXTS),
                "account_id": rng.pick(
                    [f"A{account}" for account in range(20, 63)], 0.05
                ),
                "amount": rng.decimal(*amounts),
                "stage_name": rng.mostly(
                    ["Closed Won"],
                    ["Closed Lost", "closed won", "Proposal", "Negotiation"],
                    0.4,
                ),
                "close_date": rng.day(*dates),
                "created_date": rng.day(*dates),
            }
            for number in range(160)
        ],
        "sales_orders": [
            {
                "order_id": order_id,
                "customer_number": rng.pick([*CUSTOMERS, ""]),
                "customer_name": rng.choice(TEXTS),
                "sales_region": rng.pick(TEXTS[:4]),
                "order_date": rng.day(*dates),
                "requested_ship_date": rng.day(*dates),
                "status": rng.pick(
                    ["completed", "backordered", "cancelled", "Backordered", ""]
                ),
                "priority": rng.pick(["standard", "rush", "RUSH"]),
                "channel": rng.pick(TEXTS[:3]),
                "sales_rep": rng.pick(TEXTS),
                "company_code": rng.mostly(["1000"], ["2000"]),
                "currency": rng.mostly(["USD"], ["EUR", "usd"], 0.3),
                "net_value": rng.decimal(*amounts),
                "shipments": rng.some(make_shipment),
                "notes": rng.some(
                    lambda: {
                        "note_type": rng.pick(
                            ["issue", "escalation", "feedback", "Escalation"]
                        ),
                        "note_content": rng.pick(NOTES + TEXTS[5:11]),
                    }
                ),
            }
            for order_id in range(-2, 120)
        ],
        "order_lines": [
            {
                "line_item_id": line_id,
                "order_id": rng.pick(range(-2, 130), 0.05),
                "item_number": rng.pick(["10", "20", ""]),
                "material_number": rng.pick(["01", "02", "03", "1", ""]),
                "product_name": rng.pick(TEXTS),
                "category": rng.pick(TEXTS[3:7]),
                "quantity": rng.decimal(
                    "1", "1", "1", "0", "-1", "0.333", "100000.001"
                ),
                "unit_price": rng.decimal("100", "100", "0", "0.01"),
                "discount_pct": rng.decimal("0", "2.5", "120"),
                "total_amount": rng.decimal("0", "-0.5", "1234.5", "-1234567.89"),
                "currency": rng.pick(["USD", "JPY"]),
            }
            for line_id in rng.sample(range(1000), 220)
        ],
    }


def _make_trade_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    timestamps = [datetime(2026, 3, 8, 2, 30), datetime(1999, 12, 31, 23, 59)]
    return {
        "orders": [
            {
                "o_orderkey": key,
                "o_custkey": rng.pick([1, 2]),
                "o_orderdate": rng.pick(timestamps),
            }
            for key in range(8)
        ],
        "part": [
            {
                "p_partkey": key,
                "p_name": rng.pick(TEXTS),
                "p_retailprice": rng.pick([0.0, 9.5]),
            }
            for key in range(6)
        ],
        "lineitem": [
            {
                "l_orderkey": rng.randrange(10),
                "l_partkey": rng.pick(range(7)),
                "l_linenumber": rng.pick([1, 2]),
                "l_quantity": rng.pick([-1.0, 3.0]),
                "l_discount": rng.pick([0.0, 0.1, 1.5]),
            }
            for _ in range(80)
        ],
    }


def _make_feed_row(rng: _RandomDataGenerator, feed_id: int) -> dict:
    invalid_numbers = [
        "",
        " 7",
        "7\n",
        "+7",
        "1e3",
        "7.",
        ".5",
        "1.234",
        "١٢",
        "NaN",
        "--1",
        "9" * 19,
        "123456789",
    ]
    invalid_dates = [
        "",
        "2026",
        "2026-02-30",
        "2026-6-1",
        "2026-06-01 ",
        "2026-06-01T00:00",
        "0000-01-01",
        "2100-02-29",
    ]
    valid_dates = ["2026-06-01", "2024-02-29", "0001-01-01", "1582-10-10", "9999-12-31"]
    return {
        "feed_id": feed_id,
        "batch_id": feed_id // 3,
        "received_at": datetime(2026, 6, 1)
        + timedelta(microseconds=rng.choice([-1, 0, 1, -(10**12)])),
        "order_id": rng.mostly(
            [*map(str, range(150)), "007", "-0", "9" * 18], invalid_numbers
        ),
        "customer_name": rng.mostly([*TEXTS, "🙂" * 50], ["x" * 51, None], 0.15),
        "order_date": rng.mostly(valid_dates, invalid_dates),
        "total_amount": rng.mostly(
            ["0", "-0.00", "0.01", "0.05", "10.5", "99999999.99", "-3", None],
            invalid_numbers,
        ),
        "quantity": rng.mostly(
            ["8", "08", "10", "18", "5", "-100", "9" * 18, None], invalid_numbers
        ),
        "status": rng.mostly(
            ["PENDING", "PENDING", "pending", "", "é" * 20], ["x" * 21]
        ),
        "ship_date": rng.mostly(valid_dates, invalid_dates),
        "weight_kg": rng.mostly(
            ["1", "0.01", "-2.5", "0", "-0.0", "999999.99"],
            [*invalid_numbers, "-1234567"],
        ),
        "priority": rng.mostly(
            ["LOW", "MEDIUM", "HIGH"], ["low", "", "EXTREMELY HIGH"], 0.3
        ),
    }


def _make_production_row(rng: _RandomDataGenerator) -> dict:
    plant = rng.pick(PLANTS)
    min_days_ago = {"P2": 9, "P9": 52}.get(plant, -2)
    return {
        "production_date": NOW.date()
        - timedelta(
            days=rng.choice([*range(min_days_ago, min_days_ago + 18), 55, 56, 57])
        ),
        "plant_id": plant,
        "line_name": rng.pick(LINES),
        "product_name": rng.pick(TEXTS[:4]),
        "shift_name": rng.pick(["Day", "Night"]),
        "availability_pct": rng.pick([0.0, 0.6, 0.8, 0.8125, 1.1]),
        "performance_pct": rng.pick([0.5, 0.9, 1.0]),
        "quality_pct": rng.pick([0.9, 1.0], 0.95 if plant == "" else 0.15),
        "good_units_produced": rng.pick([0, 7, 150, -20]),
        "total_units_produced": rng.pick([0, 0, 160]),
        "scrapped_units": rng.pick([0, 3]),
        "downtime_minutes": rng.pick([0, 30]),
    }


def _make_work_order(rng: _RandomDataGenerator, number: int) -> dict:
    dates = (
        "2026-05-03",
        "2026-05-04",
        "2026-07-03",
        "2026-07-04",
        "2026-07-06",
        "2026-07-11",
        "2026-07-12",
    )
    epsilon = timedelta(microseconds=1)
    week_ago = datetime(2026, 6, 23)
    dst_transition = datetime(2026, 3, 8, 2, 30)
    timestamps = [
        NOW,
        NOW - epsilon,
        NOW + epsilon,
        NOW + timedelta(hours=12),
        week_ago,
        week_ago - epsilon,
        dst_transition,
    ]

    def make_material() -> dict:
        stock = {
            "qty_required": rng.pick([0, 5, 9]),
            "qty_on_hand": rng.pick([-1, 5, 9]),
        }
        return {
            "material_name": rng.pick(TEXTS),
            "expected_resolution": rng.day(*dates),
            **stock,
        }

    def make_delivery() -> dict:
        return {
            "promise_date": rng.day(*dates),
            "estimated_ship": rng.day(*dates),
            "on_time": rng.pick([True, False]),
        }

    def make_issue() -> dict:
        return {
            "issue_id": rng.pick(["I1", "I2"]),
            "issue_type": rng.pick(TEXTS[:3]),
            "severity": rng.pick(["High", "Medium", "Low", "high"]),
            "status": rng.pick(["Open", "Open", "open", "Resolved"]),
            "created_at": rng.pick(timestamps),
            "resolved_at": rng.pick(timestamps),
        }

    return {
        "wo_id": f"W{number}",
        "product_name": rng.pick(TEXTS[:4]),
        "production_line": rng.pick(LINES[:3]),
        "quantity": rng.pick([0, 10]),
        "due_date": rng.day(*dates),
        "status": rng.pick(["At Risk", "at risk", "Complete"]),
        "material_status": rng.pick(
            ["Available", "Not Available", "available", "Shortage"]
        ),
        "plant_id": rng.pick([*PLANTS[:4], "P8"]),
        "materials": rng.some(make_material),
        "deliveries": rng.some(make_delivery),
        "issues": rng.some(make_issue),
    }


def _make_ticket_versions(rng: _RandomDataGenerator) -> list[dict]:
    def make_classification() -> str | None:
        fields = {
            "priority": rng.mostly(PRIORITIES, [1, ["P1-Critical"]]),
            "division": rng.mostly(
                ["Healthcare", "Consumer"], ["Healthcare ", {"name": "Consumer"}]
            ),
            "issue_type": rng.mostly(
                ["Sample Request", "Warranty / RMA"], ["Größe", True]
            ),
            "customer_segment": rng.mostly(["OEM", "End User"], ["oem"]),
            "sla_flag": rng.mostly([True, False], ["true", "false", "True", 1], 0.3),
            "Priority": "P4-Low",
            "routing_queue": rng.pick(TEXTS),
            "escalation_indicators": rng.pick(
                [
                    [],
                    ["safety_incident"],
                    ["safety_incident", 3, None, "x,y"],
                    [None],
                    "no",
                ]
            ),
        }
        return rng.json_text(fields)

    def make_model_reply() -> dict:
        models = ["budget_a", "premium_v1", "premium_v2", "flagship", "Flagship"]
        return {"model_name": rng.pick(models), "predicted": make_classification()}

    epsilon = timedelta(microseconds=1)
    day = timedelta(days=1)
    timestamps = [
        NOW - 40 * day,
        NOW - 30 * day,
        datetime(2026, 6, 10),
        NOW - day - epsilon,
        NOW - day,
        NOW,
        NOW + epsilon,
    ]
    versions = []
    for number in range(120):
        text = None
        for received_at in sorted(rng.sample(timestamps, rng.choice([1, 1, 2, 3]))):
            text = rng.mostly(["\n".join(rng.sample(TICKET_LINES, 3))], [text], 0.3)
            versions.append(
                {
                    "ticket_id": f"T{number}",
                    "received_at": received_at,
                    "ticket_text": text,
                    "expected_output": make_classification(),
                    "model_replies": rng.some(make_model_reply, 5),
                }
            )
    return versions


def _make_trace(rng: _RandomDataGenerator, trace_id: int) -> dict:
    number_strings = [
        "1,250.50",
        "1250.5",
        "25",
        "125",
        "-25.",
        "1,2,3",
        "1.2.3",
        "٣",
        "none",
        "7, 8",
    ]

    def make_output_text() -> str | None:
        return rng.pick([" and ".join(rng.sample(number_strings, rng.randrange(3)))])

    def make_tool_call() -> dict:
        error = rng.pick(["", "timeout"], 0.8)
        return {
            "tool_name": rng.pick(TOOLS),
            "tool_output": make_output_text(),
            "error_text": error,
            "duration_ms": rng.pick([0, 40]),
        }

    invocations = rng.some(
        lambda: rng.mostly([{"tool_name": rng.pick(TOOLS[:3])}], [{}, "finder"]), 2
    )
    ground_truth = {
        "ground_truth_invocations": rng.mostly([invocations], ["[]", {}]),
        "ground_truth_output": rng.pick(['a\n"b"', 5]),
    }
    instructions = {
        name: rng.pick(["Be brief.", "", 3], 0.3)
        for name in rng.sample(["orchestration", "response", "system"], 2)
    }
    spec = {
        "instructions": rng.mostly([instructions], ["text", [1]], 0.3),
        "retry.policy": {"wait": 1.5, "note": None},
    }
    return {
        "trace_id": trace_id,
        "run_name": rng.choice(["baseline", "optimized", "Baseline", ""]),
        "input_query": rng.choice([*NOTES, *TEXTS]),
        "ground_truth_data": rng.json_text(ground_truth),
        "agent_output": make_output_text(),
        "agent_spec": rng.json_text({**spec, "🙂": [None, {}], "ｚ": None, "": 2**70}),
        "tool_calls": rng.some(make_tool_call),
    }


def _record(rng: _RandomDataGenerator, record_id: int) -> dict:
    record_type = rng.choice(
        ["LOG", "LOG", "LOG", "EVENT", "METRIC", "METERING", "METERING", "log"]
    )
    if record_type == "METERING":
        hours_ago = rng.choice(
            [-1, 0, 1, 5, 6, 7, 300, 714, 719, 720, 721, 726, 2745.5, 2748]
        )
        logged_at = NOW - timedelta(hours=hours_ago, microseconds=rng.choice([0, 0, 1]))
    else:
        logged_at = NOW - timedelta(
            minutes=rng.choice([-1, 0, 0, 1, 30, 59.99, 60, 164_730])
        )
    severities = [
        "TRACE",
        "DEBUG",
        "INFO",
        "info",
        "ınfo",
        "WARN",
        "WARNING",
        "ERROR",
        "Error",
        "FATAL",
        "INFO\n",
        3,
    ]
    resource = {
        "executable.type": rng.mostly(["NOTEBOOK"], ["notebook", ["NOTEBOOK"]]),
        "service.name": rng.mostly(["api", "API", ""], [7]),
        "service.container.name": rng.pick(TEXTS),
        "service": {"name": "nested"},
    }
    metrics = rng.mostly(
        [{"mse": rng.pick([0.25, 3, 1e-30, "0.5", True]), "r2": rng.pick([-1.5, 0])}],
        [{}, [1]],
        0.3,
    )
    message = rng.json_text({"event": rng.pick(["fit", 1]), "metrics": metrics})
    return {
        "record_id": record_id,
        "logged_at": logged_at,
        "ingested_at": NOW,
        "record_type": record_type,
        "record_attributes": rng.json_text({"severity_text": rng.pick(severities)}),
        "resource_attributes": rng.json_text(resource),
        "record_value": rng.pick(
            [message, message, "x\n[AUDIT] y", "[audit]", "AUDIT", "42"]
        ),
        "warehouse_name": rng.pick(["big", "Big", "", "idle"]),
        "service_type": rng.pick(["compute", ""]),
        "credits_used": rng.mostly(
            map(Decimal, ["0", "1", "0.000001"]), map(Decimal, ["2", "9.5", "-3"]), 0.3
        ),
    }


def _make_task_run(rng: _RandomDataGenerator, run_id: int) -> dict:
    return {
        "run_id": run_id,
        "task_name": rng.pick(["load", "Load", ""]),
        "state": rng.pick(["FAILED", "succeeded"]),
        "error_message": rng.pick(TEXTS),
        "scheduled_time": rng.pick(
            NOW - timedelta(minutes=age) for age in (-5, 0, 10, 10, 10.001, 900)
        ),
        "completed_time": rng.pick([NOW]),
    }


def _make_question_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    questions = [
        {
            "question_id": question_id,
            "asked_at": rng.pick([NOW, NOW - timedelta(days=30)]),
            "question_text": rng.pick(NOTES + TEXTS),
            "question_kind": rng.pick(["quoted", "reworded"]),
            "need_code": rng.pick("abc"),
        }
        for question_id in range(40)
    ]
    relevance_labels = [
        {
            "question_id": rng.randrange(45),
            "order_id": rng.pick(range(30)),
            "note_no": rng.pick(range(3)),
            "relevant": rng.pick([True, False]),
        }
        for _ in range(200)
    ]
    return {
        "note_questions": questions,
        "note_marks": rng.with_copies(relevance_labels),
    }
