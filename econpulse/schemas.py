"""Schemas and integrity constraints for the landing data and the ten warehouse tables."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from econpulse.settings import ROLE_NAMES

MAX_TITLE_LENGTH = 500
MAX_LABEL_LENGTH = 50
MAX_POINTER_LENGTH = 500
SCORE_RANGE = (-1.0, 1.0)
MONEY_RANGE = (Decimal("-9999999999999999.99"), Decimal("9999999999999999.99"))

# Sentinel field default: the load timestamp, or its UTC date for date columns.
NOW = object()


@dataclass(frozen=True)
class Field:
    """A column and its constraints. For a foreign key, `parent` is the referenced table."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    between: tuple | None = None
    one_of: tuple[str, ...] | None = None
    parent: TableSpec | None = None
    default: object = None
    caseless: bool = False


@dataclass(frozen=True)
class TableSpec:
    """A table's fields and unique keys. In warehouse tables the first field is a surrogate key.

    If `date_col` is set, the warehouse partitions the table by the year of that column.
    """

    name: str
    fields: tuple[Field, ...]
    namespace: str = "landing"
    unique: tuple[tuple[str, ...], ...] = ()
    date_col: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def id_col(self) -> str:
        return self.fields[0].name

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


READINGS = TableSpec(
    name="series_observations",
    fields=(
        Field("agency_code", "string", required=True),
        Field("indicator_code", "string", required=True),
        Field("obs_date", "date", required=True),
        Field("obs_value", "double"),
        Field("fetched_at", "timestamp", required=True),
    ),
)

RAW_NEWS = TableSpec(
    name="raw_news",
    fields=(
        Field("file_path", "string", required=True),
        Field("row_no", "bigint", required=True),
        Field("article_id", "bigint"),
        Field("title", "string"),
        Field("tag", "string"),
        Field("time_text", "string"),
        Field("content", "string"),
    ),
    unique=(("file_path", "row_no"),),
)

SCORES = TableSpec(
    name="article_scores",
    fields=(
        Field("article_id", "bigint", required=True),
        Field("news_date", "date", required=True),
        Field("title", "string", required=True, max_length=MAX_TITLE_LENGTH),
        Field("sentiment_score", "double", between=SCORE_RANGE),
        Field("sentiment_label", "string", max_length=MAX_LABEL_LENGTH),
    ),
)

REGIONS = TableSpec(
    namespace="core",
    name="source_regions",
    fields=(
        Field("region_id", "bigint", required=True),
        Field("region_code", "string", required=True, max_length=10),
        Field("region_name", "string", required=True, max_length=100),
        Field("region_type", "string", required=True, one_of=("country", "continent")),
        Field("created_at", "date", required=True, default=NOW),
    ),
    unique=(("region_code",),),
)

AGENCIES = TableSpec(
    namespace="core",
    name="source_agencies",
    fields=(
        Field("agency_id", "bigint", required=True),
        Field("agency_code", "string", required=True, max_length=50),
        Field("agency_name", "string", required=True, max_length=200),
        Field("region_id", "bigint", required=True, parent=REGIONS),
    ),
    unique=(("agency_code",),),
)

INDICATORS = TableSpec(
    namespace="core",
    name="indicators",
    fields=(
        Field("indicator_id", "bigint", required=True),
        Field("indicator_code", "string", required=True, max_length=100),
        Field("indicator_name", "string", required=True, max_length=200),
        Field("unit", "string", max_length=50),
    ),
    unique=(("indicator_code",),),
)

MACRO = TableSpec(
    namespace="core",
    name="monthly_macro_indicators",
    fields=(
        Field("record_id", "bigint", required=True),
        Field("month_date", "date", required=True),
        Field("agency_id", "bigint", required=True, parent=AGENCIES),
        Field("indicator_id", "bigint", required=True, parent=INDICATORS),
        Field("indicator_value", "double"),
    ),
    unique=(("month_date", "agency_id", "indicator_id"),),
    date_col="month_date",
)

NEWS = TableSpec(
    namespace="core",
    name="daily_news",
    fields=(
        Field("article_id", "bigint", required=True),
        Field("news_date", "date", required=True),
        Field("title", "string", max_length=MAX_TITLE_LENGTH),
        Field("source_name", "string", max_length=100),
        Field("region_id", "bigint", parent=REGIONS),
        Field("sentiment_score", "double", between=SCORE_RANGE),
        Field("sentiment_label", "string", max_length=MAX_LABEL_LENGTH),
        Field("lake_pointer_url", "string", max_length=MAX_POINTER_LENGTH),
    ),
    date_col="news_date",
)

ROLES = TableSpec(
    namespace="auth",
    name="roles",
    fields=(
        Field("role_id", "bigint", required=True),
        Field("role_name", "string", required=True, max_length=50),
        Field("description", "string", max_length=255),
        Field("created_at", "date", required=True, default=NOW),
    ),
    unique=(("role_name",),),
)

USERS = TableSpec(
    namespace="auth",
    name="app_users",
    fields=(
        Field("user_id", "bigint", required=True),
        Field("username", "string", required=True, max_length=100, caseless=True),
        Field("password_hash", "string", required=True, max_length=255),
        Field("salt", "string", required=True, max_length=255),
        Field("email", "string", required=True, max_length=255),
        Field("first_name", "string", max_length=100),
        Field("last_name", "string", max_length=100),
        Field("is_active", "boolean", required=True, default=True),
        Field("created_at", "date", required=True, default=NOW),
        Field("updated_at", "date", required=True, default=NOW),
    ),
    unique=(("username",), ("email",)),
)

COMPANIES = TableSpec(
    namespace="auth",
    name="companies",
    fields=(
        Field("company_id", "bigint", required=True),
        Field("company_name", "string", required=True, max_length=200),
        Field("created_at", "date", required=True, default=NOW),
    ),
    unique=(("company_name",),),
)

GRANTS = TableSpec(
    namespace="auth",
    name="user_access",
    fields=(
        Field("access_id", "bigint", required=True),
        Field("user_id", "bigint", required=True, parent=USERS),
        Field("role_name", "string", required=True, one_of=ROLE_NAMES),
        Field("company_id", "bigint", parent=COMPANIES),
        Field("region_id", "bigint", parent=REGIONS),
        Field("created_at", "date", required=True, default=NOW),
    ),
    unique=(("user_id", "role_name", "company_id", "region_id"),),
)

ASSETS = TableSpec(
    namespace="core",
    name="assets",
    fields=(
        Field("asset_id", "bigint", required=True),
        Field("asset_name", "string", required=True, max_length=200),
        Field("asset_class", "string", required=True, max_length=100),
        Field("region_id", "bigint", parent=REGIONS),
        Field("company_id", "bigint", parent=COMPANIES),
        Field("market_value", "decimal(18,2)", between=MONEY_RANGE),
        Field("currency_code", "string", max_length=3),
        Field("as_of_date", "date", required=True),
        Field("notes", "string", max_length=500),
        Field("created_at", "timestamp", required=True, default=NOW),
    ),
)

WAREHOUSE_TABLES = (
    REGIONS,
    AGENCIES,
    INDICATORS,
    MACRO,
    NEWS,
    ASSETS,
    ROLES,
    USERS,
    COMPANIES,
    GRANTS,
)

# All warehouse tables except `roles`, which is a static lookup of the three roles.
DATA_TABLES = tuple(spec for spec in WAREHOUSE_TABLES if spec is not ROLES)

FETCHED_SERIES_KEY = ("agency_code", "indicator_code")
STORED_SERIES_KEY = ("agency_id", "indicator_id")
(RAW_ROW_KEY,) = RAW_NEWS.unique
(OBSERVATION_KEY,) = MACRO.unique
(GRANT_KEY,) = GRANTS.unique
VALUATION_KEY = ("asset_name", "as_of_date")
