"""Shared fixtures for Spark sessions and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from sponsorlens.operators.joins import ROWS_PER_SLICE_SETTING
from sponsorlens.plans.portfolio import RawPortfolio, open_raw
from sponsorlens.plans.rollups import Rollups
from sponsorlens.session import build_session
from sponsorlens.sources.scratch import CHECKPOINT_SETTING
from tests import builders, odd_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    java_options = (
        f"-XX:+UseParallelGC -Dderby.stream.error.file={temp_dir / 'derby.log'}"
    )
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": java_options,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get(CHECKPOINT_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(str(temp_dir / "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark_at_scale(spark: SparkSession) -> SparkSession:
    """Return a session that treats small tables as large, with shuffle joins and hot key salting."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    session.conf.set(ROWS_PER_SLICE_SETTING, "5")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def irregular_dir() -> str:
    """Return the path of an optional sample with many nulls and duplicates, or skip if missing."""
    if not Path(data_dir := _get_sample_dir("odd")).is_dir():
        pytest.skip(f"there is no sample in {data_dir}")
    return data_dir


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return builders.write_raw_tables(
        tmp_path_factory.mktemp("odd"), **odd_rows.tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return builders.write_raw_tables(
        tmp_path_factory.mktemp("empty"), brands=[], influencers=[], campaigns=[]
    )


@pytest.fixture
def portfolio_of(spark: SparkSession, tmp_path_factory) -> Callable[..., RawPortfolio]:
    """Return a portfolio factory that takes raw rows as in ``builders.write_raw_tables``."""

    def build_portfolio(trust_ids: bool = True, **tables: list[dict]) -> RawPortfolio:
        data_dir = builders.write_raw_tables(tmp_path_factory.mktemp("raw"), **tables)
        return open_raw(spark, data_dir, trust_ids)

    return build_portfolio


@pytest.fixture
def rollups_of(portfolio_of) -> Callable[..., Rollups]:
    return lambda **tables: Rollups(portfolio_of(**tables))


def _get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))
