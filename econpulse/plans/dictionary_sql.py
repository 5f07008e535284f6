"""DuckDB SQL for the data dictionary, with one profiling query per column."""

from econpulse.schemas import DATA_TABLES, Field, TableSpec


def _profile_column_sql(spec: TableSpec, field: Field) -> str:
    parent_table = (
        "roles" if field.name == "role_name" else field.parent and field.parent.name
    )
    value = f"nullif({field.name}, 'NaN')" if field.type == "double" else field.name
    length = f"length({value})" if field.type == "string" else "NULL::BIGINT"
    numeric_value = (
        value if field.type.startswith(("bigint", "double", "decimal")) else "NULL"
    )
    date_value = {"date": value, "timestamp": f"({value} AT TIME ZONE 'UTC')"}.get(
        field.type, "NULL"
    )
    return f"""
SELECT '{spec.name}' AS table_name, '{field.name}' AS column_name, '{field.type}' AS data_type,
       {field is spec.fields[0]} AS is_primary_key, nullif('{parent_table}', 'None') AS parent_table,
       count(*) AS row_count, count(*) FILTER ({value} IS NULL) AS null_count,
       count(DISTINCT {value}) AS distinct_count, max({length}) AS max_length,
       min({numeric_value}::DOUBLE) AS min_number, max({numeric_value}::DOUBLE) AS max_number,
       min({date_value}::DATE) AS first_date, max({date_value}::DATE) AS last_date
FROM {spec.name}"""


DATA_DICTIONARY_REFRESH = " UNION ALL ".join(
    _profile_column_sql(spec, field) for spec in DATA_TABLES for field in spec.fields
)
