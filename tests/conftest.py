import os
from concurrent.futures import ThreadPoolExecutor
from threading import local
from typing import NamedTuple

import pytest

from crawlweave import build_session
from tests.awkward import EdgeCaseCrawlGenerator
from tests.datasets import Dataset

GENERATED_DATASETS = ("awkward", "empty")


def pytest_addoption(parser):
    parser.addoption(
        "--datasets",
        default="awkward-1,sf0.001",
        help="what to run the queries on: folders of TEST_DATA_DIR, 'empty', or 'awkward-SEED'",
    )


def pytest_generate_tests(metafunc):
    if "dataset_name" in metafunc.fixturenames:
        names = metafunc.config.getoption("datasets").split(",")
        if metafunc.definition.get_closest_marker("stored_data_only"):
            names = [
                name
                for name in names
                if name.partition("-")[0] not in GENERATED_DATASETS
            ]
        metafunc.parametrize("dataset_name", names)


def pytest_collection_modifyitems(items):
    """Run tests that monkeypatch the library last, after the background queries in ``results`` finish."""
    items.sort(key=lambda item: "monkeypatch" in item.fixturenames)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
            "spark.buffer.pageSize": "1m",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
            # Fail any plan that contains an implicit cross join.
            "spark.sql.crossJoin.enabled": "false",
            # Results must not depend on the time zone, so test in one with daylight saving time.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def datasets(tmp_path_factory):
    """Return a cache of datasets by name, each generated or opened on first access."""

    class DatasetCache(dict):
        def __missing__(self, name):
            kind, _, seed = name.partition("-")
            if kind in GENERATED_DATASETS:
                tables = EdgeCaseCrawlGenerator(int(seed)).tables() if seed else {}
                self[name] = Dataset.write(tmp_path_factory.mktemp(kind), **tables)
            else:
                self[name] = Dataset(os.path.join(os.environ["TEST_DATA_DIR"], name))
            return self[name]

    return DatasetCache()


@pytest.fixture
def dataset(datasets, dataset_name):
    return datasets[dataset_name]


@pytest.fixture(scope="session")
def awkward(datasets):
    return datasets["awkward-1"]


class Result(NamedTuple):
    columns: list[str]
    rows: list


@pytest.fixture(scope="session")
def results(request, spark, datasets):
    """Run each (query, dataset) pair used by the selected tests once, in a thread pool.

    Query planning dominates on small datasets, so concurrency saves most of the wall time.
    """
    thread_state = local()

    def run_query(query, path):
        if not hasattr(thread_state, "spark"):
            thread_state.spark = spark.newSession()
        df = query(thread_state.spark, path)
        return Result(df.columns, df.collect())

    query_cases = dict.fromkeys(
        (item.callspec.params["query"], item.callspec.params["dataset_name"])
        for item in request.session.items
        if "result" in item.fixturenames
    )
    pool = ThreadPoolExecutor(5)
    yield {
        (query, name): pool.submit(run_query, query, datasets[name].path)
        for query, name in query_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(results, query, dataset_name):
    """Return the result of running the test's ``query`` on its ``dataset``."""
    return results[query, dataset_name].result()
