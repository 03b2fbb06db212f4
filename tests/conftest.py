from __future__ import annotations

import pytest

from cupel.storage.scratch import clear_scratch
from cupel.storage.warehouse import Warehouse
from tests.odd_snapshot import generate_edge_case_tables
from tests.support import create_local_session, settings, write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_local_session(tmp_path_factory.mktemp("spark"))
    yield session
    clear_scratch(session)


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins so that joins are planned as if both sides were large."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def null_keys_dir(tmp_path_factory):
    return write_snapshot(
        tmp_path_factory.mktemp("null_keys"),
        generate_edge_case_tables(seed=1, null_keys=True),
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("empty"), {})
