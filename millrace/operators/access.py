"""Row-level access filtering by plant, region or another scope.

Intended for jobs that have already identified the user. This is not a security boundary: anyone with read
access to the underlying files can read every row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import lookup_join

# Roles with access to all rows.
ADMIN_ROLES = ("ACCOUNTADMIN", "SYSADMIN")


@dataclass(frozen=True)
class AccessPolicy:
    """Row access policy. ``assignments`` maps ``user_email`` to the ``scope`` column, which protected tables share."""

    assignments: DataFrame
    scope: str
    admin_roles: tuple[str, ...] = ADMIN_ROLES

    def restrict(self, df: DataFrame, user_email: str, user_role: str) -> DataFrame:
        """Filter to the rows the user can access. A non-admin user with no assignments gets no rows."""
        if user_role in self.admin_roles:
            return df
        user_scopes_df = self.assignments.filter(
            F.col("user_email") == user_email
        ).select(self.scope)
        return lookup_join(df, user_scopes_df, self.scope, "left_semi")

    def share_out(self, subtotals_df: DataFrame, users_df: DataFrame) -> DataFrame:
        """Join each user (``user_email``, ``user_role``) to the per-scope subtotals they can access.

        A user with no accessible subtotals gets a single row with null subtotal columns.
        """
        is_admin = F.coalesce(F.col("user_role").isin(*self.admin_roles), F.lit(False))
        user_scopes_df = self.assignments.select(
            "user_email", self.scope, F.lit(False).alias("_any_scope")
        ).distinct()
        grants_df = users_df.select(
            "user_email", "user_role", is_admin.alias("_any_scope")
        ).distinct()
        grants_df = grants_df.join(
            user_scopes_df, ["user_email", "_any_scope"], "left"
        ).select(
            "user_email", "user_role", "_any_scope", F.col(self.scope).alias("_granted")
        )
        keyed_subtotals_df = (
            subtotals_df.withColumn("_any_scope", F.explode(F.lit([True, False])))
            .filter(F.col("_any_scope") | F.col(self.scope).isNotNull())
            .withColumn("_granted", F.when(~F.col("_any_scope"), F.col(self.scope)))
        )
        joined_df = lookup_join(
            grants_df, keyed_subtotals_df, ["_any_scope", "_granted"], nulls_match=True
        )
        return joined_df.drop("_any_scope", "_granted")
