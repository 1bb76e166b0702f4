from __future__ import annotations

import multiprocessing

import pytest

from tests.awkward import write_archive
from tests.sessions import run_queries, start_session
from tests.support import data_folder
from yardlake.storage.warehouse import Warehouse

_QUERY_TIMEOUT_SECONDS = 3600


def checks_a_query(test) -> bool:
    return "result" in test.fixturenames


def pytest_collection_modifyitems(items):
    """Run end-to-end query tests last to give the background queries time to finish."""
    items.sort(key=checks_a_query)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    with start_session(str(tmp_path_factory.mktemp("catalog"))) as session:
        yield session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def archives(tmp_path_factory):
    """Map each test dataset name to its input directory."""
    return {
        "awkward": write_archive(tmp_path_factory.mktemp("awkward")),
        "empty": write_archive(tmp_path_factory.mktemp("empty"), empty=True),
        "small": data_folder("sf0.001"),
        "medium": data_folder("sf0.01"),
        "large": data_folder("sf0.1"),
    }


@pytest.fixture
def folder(archives, archive):
    return archives[archive]


@pytest.fixture(scope="session", autouse=True)
def running_queries(request, archives, tmp_path_factory):
    """Run the selected tests' queries in a background process while the other tests execute."""
    test_params = [
        test.callspec.params for test in request.session.items if checks_a_query(test)
    ]
    runs = list(
        dict.fromkeys(
            (params["query"], archives[params["archive"]]) for params in test_params
        )
    )
    catalog_folder = str(tmp_path_factory.mktemp("catalog"))
    with multiprocessing.get_context("spawn").Pool(1) as pool:
        yield pool.apply_async(run_queries, (runs, catalog_folder)) if runs else None


@pytest.fixture(scope="session")
def query_outcomes(running_queries):
    return running_queries.get(_QUERY_TIMEOUT_SECONDS)


@pytest.fixture
def result(query_outcomes, query, folder):
    """Return the result rows for the query and dataset selected with ``parametrize_queries``."""
    outcome = query_outcomes[query, folder]
    if isinstance(outcome, str):
        pytest.fail(outcome, pytrace=False)
    return outcome.to_pylist()
