import os

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from econpulse.schemas import TableSpec
from econpulse.session import build_session
from econpulse.sources.tables import Tables
from tests.odd_tables import generate_edge_case_tables, write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.ui.explainMode": "simple",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.log.level": "OFF",
    }
    return build_session("local[*]", conf)


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd")
    for spec, rows in generate_edge_case_tables().items():
        write_table(folder, spec, rows)
    return str(folder)


@pytest.fixture(scope="session")
def odd(spark, odd_folder) -> Tables:
    return Tables(spark, odd_folder)


@pytest.fixture(params=["sample_folder", "odd_folder"])
def folder(request) -> str:
    """Parametrize a test over the sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from tuples, padding short tuples with nulls."""

    def create_df(schema: str | TableSpec, rows=()):
        struct = StructType.fromDDL(
            schema.schema if isinstance(schema, TableSpec) else schema
        )
        records = [dict(zip(struct.names, row)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
        )

    return create_df


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def like_large_tables(configure):
    """Disable partition coalescing and auto-broadcast so small inputs get large-table plans."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
