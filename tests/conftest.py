import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from tasteflow.operators import alternation
from tasteflow.session import build_session
from tasteflow.sources.tables import SCHEMAS
from tests.awkward import make_edge_case_tables
from tests.support import write_rows


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tasteflow-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def spark_settings(spark):
    """Return a context manager that temporarily overrides session settings."""

    @contextmanager
    def override_settings(settings):
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)

    return override_settings


@pytest.fixture(params=["small catalogue", "large catalogue"])
def any_catalogue(request, monkeypatch):
    """Parametrize a test over the broadcast (small catalogue) and non-broadcast (large catalogue) ALS code paths."""
    monkeypatch.setattr(alternation, "MAX_RATINGS_PER_TASK", 200)
    monkeypatch.setattr(alternation, "MAX_GATHERED_BYTES", 0)
    if request.param == "large catalogue":
        monkeypatch.setattr(alternation, "MAX_MOMENTS_BYTES", 0)
        monkeypatch.delattr(alternation, "BroadcastAlternation")


@pytest.fixture(scope="session")
def sample_data():
    """Return the path to a realistic dataset that is large enough to train models on."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample data folder sf0.01."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory):
    """Return the path to a small edge-case dataset, with each table split across several files."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in make_edge_case_tables().items():
        for part in range(3):
            write_rows(data_dir, name, rows[part::3])
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory):
    """Return the path to a dataset of empty tables."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_rows(data_dir, name, [])
    return str(data_dir)


@pytest.fixture(params=["sample_data", "awkward_data", "empty_data"])
def any_data(request):
    """Parametrize a test over all datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["sample_data", "awkward_data"])
def filled_data(request):
    """Parametrize a test over the non-empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def output(tmp_path):
    """Return the path to a job output directory that does not exist yet."""
    return str(tmp_path / "output")
