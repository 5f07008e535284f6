"""Bulk changes to accounts, grants and asset valuations, requested by natural key instead of id."""

import logging
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from econpulse.operators.integrity import (
    REQUIRED,
    violation_conditions,
    find_key_conflicts,
    normalized_key_columns,
)
from econpulse.operators.joins import allow_skew_split
from econpulse.operators.relational import (
    Lookup,
    drop_incomplete,
    insert_if_absent,
    resolve_natural_keys,
    union_all,
)
from econpulse.schemas import ASSETS, GRANT_KEY, GRANTS, USERS, VALUATION_KEY
from econpulse.session import materialize
from econpulse.settings import ROLE_NAMES
from econpulse.sources.tables import Tables
from econpulse.warehouse.store import ENFORCED_RULES, LoadReport, Warehouse

log = logging.getLogger(__name__)

# An inactive account last updated before this date is considered closed.
CLOSED_ACCOUNT_CUTOFF = date(2023, 1, 1)


class UserImportResult(NamedTuple):
    """The load `report` of a user import and the rejected rows (`refused`) with their `reasons`."""

    report: LoadReport
    refused: DataFrame


def _build_scope_lookups(tables: Tables) -> list[Lookup]:
    return [
        Lookup(tables.regions, "region_code", "region_id"),
        Lookup(tables.companies, "company_name", "company_id"),
    ]


def load_valuations(
    warehouse: Warehouse,
    requests: DataFrame,
    now: datetime | None = None,
    strict: bool = False,
) -> LoadReport:
    """Insert valuations, resolving their optional `region_code` and `company_name` to ids.

    Requests are deduplicated on asset name and date, keeping the first by `requested_at` and
    `request_id`; existing keys are skipped. Text over the length limit is stored untruncated so
    that the audit reports it. With `strict`, it fails the whole load instead.
    """
    warehouse.take_over(ASSETS)
    order_by = ["requested_at", "request_id"]
    resolved = resolve_natural_keys(requests, _build_scope_lookups(warehouse))
    new_rows = insert_if_absent(resolved, warehouse.assets, VALUATION_KEY, order_by)
    rules = ENFORCED_RULES if strict else [REQUIRED]
    return warehouse.insert(
        ASSETS, new_rows, order_by, offered=requests, rules=rules, now=now
    )


def load_grants(
    warehouse: Warehouse, requests: DataFrame, now: datetime | None = None
) -> LoadReport:
    """Insert the grants requested by `username`, `role_name`, `company_name` and `region_code`.

    Duplicate grants and requests with a name that cannot be resolved are skipped.
    """
    valid = drop_incomplete(requests, ["username"]).filter(
        F.col("role_name").isin(*ROLE_NAMES)
    )
    lookups = [
        Lookup(warehouse.users, "username", "user_id"),
        *_build_scope_lookups(warehouse),
    ]
    new_rows = insert_if_absent(
        resolve_natural_keys(valid, lookups), warehouse.grants, GRANT_KEY
    )
    return warehouse.insert(GRANTS, new_rows, GRANT_KEY, offered=requests, now=now)


def validate_accounts(accounts: DataFrame, users: DataFrame) -> DataFrame:
    """Add a `reasons` column of validation errors: missing, too long or duplicate username or email.

    Accounts that conflict within the batch are all rejected, since none takes precedence.
    """
    validated, reasons = accounts, []
    for key in USERS.unique:
        (name,), (normalized_key,) = key, normalized_key_columns(USERS, key)
        conflicts = allow_skew_split(
            find_key_conflicts(accounts, users, USERS, key)
        ).toDF(f"taken_{name}")
        validated = validated.join(
            conflicts, normalized_key == F.col(f"taken_{name}"), "left"
        )
        checks = violation_conditions(USERS.field(name)) | {
            "unique": F.isnotnull(f"taken_{name}")
        }
        reasons += [
            F.when(is_violated, f"{rule} {name}")
            for rule, is_violated in checks.items()
        ]
    return validated.select(
        *accounts.columns, F.array_compact(F.array(*reasons)).alias("reasons")
    )


def import_users(
    warehouse: Warehouse, accounts: DataFrame, now: datetime | None = None
) -> UserImportResult:
    """Insert the accounts that pass `validate_accounts`. Omitted columns take their defaults."""
    validated = materialize(validate_accounts(accounts, warehouse.users))
    is_valid = F.size("reasons") == 0
    report = warehouse.insert(
        USERS,
        validated.filter(is_valid),
        ["username"],
        offered=validated,
        rules=[REQUIRED],
        now=now,
    )
    rejected = validated.filter(~is_valid).select("username", "email", "reasons")
    return UserImportResult(report, warehouse.record_refused("accounts", rejected))


def delete_users(warehouse: Warehouse, user_ids: DataFrame) -> int:
    """Delete the users in the `user_id` column and their grants; return the number of users deleted.

    Grants are deleted first, so an interrupted run leaves no orphaned grants.
    """
    ids_to_delete = materialize(
        warehouse.users.join(user_ids, "user_id", "left_semi").select("user_id")
    )
    count = ids_to_delete.count()
    if count:
        for spec in (GRANTS, USERS):
            remaining = warehouse.read_table(spec).join(
                ids_to_delete, "user_id", "left_anti"
            )
            warehouse.replace_table(spec, remaining)
    log.info("deleted %d users", count)
    return count


def get_closed_accounts(
    users: DataFrame, closed_before: date = CLOSED_ACCOUNT_CUTOFF
) -> DataFrame:
    return users.filter(~F.col("is_active") & (F.col("updated_at") < closed_before))


def delete_users_cascade(
    spark: SparkSession, folder: str, closed_before: date = CLOSED_ACCOUNT_CUTOFF
) -> DataFrame:
    """Delete closed accounts from a working copy and return the remaining users and grants."""
    warehouse = Warehouse.copy_of(Tables(spark, folder))
    delete_users(warehouse, get_closed_accounts(warehouse.users, closed_before))
    return union_all(
        warehouse.read_table(spec).select(
            F.lit(spec.name).alias("table_name"),
            F.col(spec.id_col).alias("row_id"),
            "user_id",
        )
        for spec in (USERS, GRANTS)
    )
