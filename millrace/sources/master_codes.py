"""The four small lookup tables stored in ``master_codes``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENGLISH = "E"


def filter_by_code_type(codes: DataFrame, code_type: str) -> DataFrame:
    """Return the rows for one code type, across all languages and scopes."""
    return codes.filter(F.col("code_type") == code_type)


def get_countries(codes: DataFrame, language: str = ENGLISH) -> DataFrame:
    """Return one row per country that has a label in ``language``."""
    localized_df = filter_by_code_type(codes, "country").filter(
        F.col("code_scope") == language
    )
    return localized_df.select(
        F.col("code").alias("country_code"), F.col("label").alias("country_name")
    )


def companies(codes: DataFrame) -> DataFrame:
    """Return the companies with their country codes. A country may have multiple companies."""
    return filter_by_code_type(codes, "company").select(
        F.col("code_scope").alias("country_code"),
        F.col("code").alias("company_code"),
        F.col("label").alias("company_name"),
        F.col("currency").alias("company_currency"),
    )


def materials(codes: DataFrame, language: str = ENGLISH) -> DataFrame:
    """Return one row per material that has a description in ``language``."""
    localized_df = filter_by_code_type(codes, "material").filter(
        F.col("code_scope") == language
    )
    return localized_df.select(
        F.col("code").alias("material_number"),
        F.col("label").alias("material_description"),
        "material_type",
        "material_group",
        "unit_of_measure",
        "weight_unit",
        "gross_weight",
    )


def get_plant_users(codes: DataFrame) -> DataFrame:
    """Return one row per user and plant that the user is authorized to view."""
    assignments_df = filter_by_code_type(codes, "plant_user")
    return assignments_df.select(
        F.col("code").alias("user_email"), F.col("code_scope").alias("plant_id")
    )
