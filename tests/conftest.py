import os
from collections.abc import Callable, Iterator

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storelens.schemas import Schema, to_ddl
from storelens.session import local_session
from storelens.sources.lake import Lake
from storelens.sources.scratch import materialize
from storelens.views import Chain
from tests.feeds import write_dirty_feeds, write_feeds

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = local_session(
        os.cpu_count(),
        {
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "3",
            "spark.driver.memory": "4g",
            # Tests are too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1",
            # This zone has a DST transition in the trading period, which must not affect results.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _data_dir("sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_dirty_feeds(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_feeds(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def chain_of(spark, tmp_path_factory) -> Callable[..., Chain]:
    """Return a factory that builds a ``Chain`` from rows keyed by feed name."""
    return lambda **feed_rows: Chain(
        spark, write_feeds(tmp_path_factory.mktemp("feeds"), **feed_rows)
    )


@pytest.fixture(scope="session")
def frame(spark) -> Callable[[list[tuple], Schema | str], DataFrame]:
    """Return a factory that builds a DataFrame from tuples without starting Python workers."""

    def create_df(rows: list[tuple], schema: Schema | str) -> DataFrame:
        spark_schema = StructType.fromDDL(
            schema if isinstance(schema, str) else to_ddl(schema)
        )
        records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
        table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
        return spark.createDataFrame(table, spark_schema)

    return create_df


@pytest.fixture
def settings(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides session settings for the duration of one test."""
    original_values = {}

    def apply_overrides(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_values.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_trusted(spark, sample_dir) -> DataFrame:
    return materialize(Chain(spark, sample_dir).trusted())


@pytest.fixture(scope="session")
def messy_trusted(spark, messy_dir) -> DataFrame:
    return materialize(Chain(spark, messy_dir).trusted())
