"""Ticket classification schemas, allowed values, and the default keyword rules used when no model is supplied."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.text import first_line, case_when, mentions, strip_quoted_lines
from millrace.operators.classify import make_rule_classifier

CRITICAL = "P1-Critical"
HIGH = "P2-High"
STANDARD = "P3-Standard"
LOW = "P4-Low"
URGENT_PRIORITIES = (CRITICAL, HIGH)

# Schemas for the full ten-field classification and for the subset that routing needs.
REPLY_SCHEMA = """
    division string, issue_type string, priority string, priority_reasoning string, routing_queue string,
    product_family string, customer_segment string, suggested_response_template string, sla_flag boolean,
    escalation_indicators array<string>"""
ROUTING_SCHEMA = "priority string, routing_queue string, sla_flag boolean, escalation_indicators array<string>"

# Allowed values for each enum field of a classification.
ALLOWED_VALUES = {
    "priority": (CRITICAL, HIGH, STANDARD, LOW),
    "customer_segment": (
        "OEM",
        "Distributor",
        "Converter",
        "End User",
        "Government/Defense",
    ),
    "division": (
        "Industrial Adhesives & Tapes",
        "Safety & Industrial",
        "Electronics & Energy",
        "Healthcare",
        "Transportation & Electronics",
        "Consumer",
    ),
    "issue_type": (
        "Product Defect / Failure",
        "Technical Specification Inquiry",
        "Custom Formulation Request",
        "Supply Chain / Delivery",
        "Regulatory / Compliance",
        "Warranty / RMA",
        "Pricing / Contract Dispute",
        "Sample Request",
        "Application Engineering Support",
    ),
}

# Allowed escalation indicators, each mapped to the keyword that triggers it.
ESCALATION_KEYWORDS = {
    "production_line_down": "halted",
    "safety_incident": "injur",
    "regulatory_deadline": "regulator",
    "executive_involvement": "executive",
    "contractual_risk": "penalty",
}

# Validation rules for a full classification; queues and response templates are given as regexes.
FULL_REPLY_ALLOWED_VALUES = {
    **ALLOWED_VALUES,
    "escalation_indicators": tuple(ESCALATION_KEYWORDS),
    "routing_queue": "(IAT|SI|EE|HC|TE|CON)-(AppEng|QA|TechServ|Regulatory|Sales|Warranty|Logistics)-.+",
    "suggested_response_template": (
        "ACK-(P1-DEFECT|P1-SAFETY|P2-QUALITY|P2-REGULATORY|SPEC-REQUEST|SAMPLE-REQUEST|RMA|WARRANTY|APPENG|GENERAL"
        "|PRICING)"
    ),
}

# Keyword rules; the first match wins.
PRIORITY_KEYWORDS = {
    CRITICAL: ("halted", "injur"),
    HIGH: ("regulator", "executive", "penalty"),
    LOW: ("catalog",),
}
QUEUE_KEYWORDS = {
    "QA": ("defect",),
    "Warranty": ("warranty",),
    "Logistics": ("shipment",),
    "Sales": ("price",),
}
DEFAULT_QUEUE = "TechServ"

# The default prompt contains only the ticket text.
PROMPT_TEMPLATE = "{ticket_text}"


def _classify_priority(text: Column) -> Column:
    return case_when(
        (
            (mentions(text, keywords), priority)
            for priority, keywords in PRIORITY_KEYWORDS.items()
        ),
        STANDARD,
    )


def _classify_queue(text: Column) -> Column:
    return case_when(
        (
            (mentions(text, keywords), queue)
            for queue, keywords in QUEUE_KEYWORDS.items()
        ),
        DEFAULT_QUEUE,
    )


def _extract_escalation_indicators(text: Column) -> Column:
    indicators = (
        F.when(mentions(text, [keyword]), name)
        for name, keyword in ESCALATION_KEYWORDS.items()
    )
    return F.array_compact(F.array(*indicators))


route_by_keywords = make_rule_classifier(
    priority=_classify_priority,
    routing_queue=_classify_queue,
    sla_flag=lambda text: _classify_priority(text).isin(*URGENT_PRIORITIES),
    escalation_indicators=_extract_escalation_indicators,
)
triage_full_text = make_rule_classifier(priority=_classify_priority)
triage_subject = make_rule_classifier(
    priority=lambda text: _classify_priority(first_line(text))
)
triage_unquoted = make_rule_classifier(
    priority=lambda text: _classify_priority(strip_quoted_lines(text))
)
