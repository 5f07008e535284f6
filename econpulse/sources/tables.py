"""Read the tables in a directory using their declared schemas."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from econpulse import schemas
from econpulse.functions.numbers import nan_to_null
from econpulse.functions.text import normalize_title
from econpulse.operators.relational import drop_incomplete
from econpulse.schemas import TableSpec
from econpulse.sources import folders
from econpulse.sources.stored import StoredTable

_DERIVED_TYPES = {"title_key": "string", "year": "int"}


def replace_nan_with_null(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Replace NaN with null in double columns, since one NaN would propagate to any mean or max."""
    double_cols = {
        field.name: nan_to_null(field.name)
        for field in spec.fields
        if field.type == "double"
    }
    return df.withColumns(double_cols) if double_cols else df


def derived_columns(spec: TableSpec) -> dict[str, Column]:
    """Return the derived columns a warehouse stores: `title_key` for news, `year` if dated."""
    derived = {"title_key": normalize_title("title")} if spec is schemas.NEWS else {}
    return derived | ({"year": F.year(spec.date_col)} if spec.date_col else {})


def _table_property(spec: TableSpec) -> property:
    return property(
        lambda tables: tables.read_table(spec), doc=f"The table `{spec.name}`."
    )


class Tables:
    """Table reader for a warehouse or a directory that stores each table as `<name>.parquet`."""

    readings = _table_property(schemas.READINGS)
    raw_news = _table_property(schemas.RAW_NEWS)
    scores = _table_property(schemas.SCORES)
    regions = _table_property(schemas.REGIONS)
    agencies = _table_property(schemas.AGENCIES)
    indicators = _table_property(schemas.INDICATORS)
    macro = _table_property(schemas.MACRO)
    news = _table_property(schemas.NEWS)
    assets = _table_property(schemas.ASSETS)
    roles = _table_property(schemas.ROLES)
    users = _table_property(schemas.USERS)
    companies = _table_property(schemas.COMPANIES)
    grants = _table_property(schemas.GRANTS)

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def stored(self, spec: TableSpec) -> StoredTable:
        """Return the `StoredTable` for `spec` in the warehouse at this directory."""
        derived_fields = [
            f"{name} {_DERIVED_TYPES[name]}" for name in derived_columns(spec)
        ]
        return StoredTable(
            self.spark,
            f"{self.folder}/{spec.namespace}/{spec.name}",
            ", ".join([spec.schema, *derived_fields]),
            partition="year" if spec.date_col else None,
            id_col=spec.id_col,
        )

    def has(self, spec: TableSpec) -> bool:
        return (
            folders.exists(self.spark, self._file(spec)) or self.stored(spec).exists()
        )

    def read_table(
        self,
        spec: TableSpec,
        columns: Sequence[str] | None = None,
        years: Collection[int] | None = None,
        complete: Sequence[str] = (),
    ) -> DataFrame:
        """Read a table's declared columns, or `columns`, which may include its `derived_columns`.

        Rows are filtered to `years`, and those with a null or NaN in `complete` columns are dropped.
        """
        df = self._scan(spec)
        if complete:
            # Also filter before replacing NaN, so the predicate can be pushed down to the scan.
            df = drop_incomplete(
                replace_nan_with_null(drop_incomplete(df, complete), spec), complete
            )
        else:
            df = replace_nan_with_null(df, spec)
        if (
            (columns or years is not None)
            and spec.date_col
            and "year" not in df.columns
        ):
            df = df.withColumns(derived_columns(spec))
        if isinstance(years, range):
            df = df.filter(F.col("year").between(years.start, years.stop - 1))
        elif years is not None:
            df = df.filter(F.col("year").isin(list(years)))
        return df.select(*columns) if columns else df.drop(*_DERIVED_TYPES)

    def in_years_of(self, spec: TableSpec, batch: DataFrame) -> DataFrame:
        """Read a table, filtered to the years present in `batch`."""
        (years,) = batch.agg(F.collect_set(F.year(spec.date_col))).first()
        return self.read_table(spec, years=years)

    @property
    def title_keys(self) -> DataFrame:
        """The `title_key` of every stored article (precomputed in a warehouse)."""
        return self.read_table(schemas.NEWS, ["title_key"])

    def stream_table(
        self, spec: TableSpec, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read `<name>.parquet` as a stream of existing and newly arriving files."""
        reader = self.spark.readStream.schema(spec.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Spark can only stream from a single file if the path is a glob pattern.
        return replace_nan_with_null(
            reader.parquet(f"{self.folder}/{{{spec.name}}}.parquet"), spec
        )

    def _file(self, spec: TableSpec) -> str:
        return f"{self.folder}/{spec.name}.parquet"

    def _scan(self, spec: TableSpec) -> DataFrame:
        if folders.exists(self.spark, self._file(spec)):
            return self.spark.read.schema(spec.schema).parquet(self._file(spec))
        if self.stored(spec).exists():
            return self.stored(spec).read()
        raise FileNotFoundError(f"{self.folder} holds no table {spec.name}")
