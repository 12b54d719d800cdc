"""Shared fixtures."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter

from hourlake.session import build_session
from hourlake.sources import files, layouts
from hourlake.sources.tables import Table
from tests.odd_dataset import generate_edge_case_tables, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone with DST to expose time zone dependencies."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the sample data directory, which has one subdirectory per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    """Write the edge-case dataset and return its directory."""
    return write_dataset(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture
def raw(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "raw"), layouts.RAW)


@pytest.fixture
def curated(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "curated"), layouts.CURATED)


@pytest.fixture
def snapshot(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "snapshot"), layouts.SNAPSHOT)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def stopped(monkeypatch):
    """Return a context manager that fails a job just before or after a table's nth commit."""

    @contextmanager
    def fail_at_commit(table: Table, publication: int = 1, after: bool = False):
        create_text, commit_paths = files.create_text, []

        def failing_create_text(spark, path: str, text: str) -> None:
            is_commit = path.startswith(f"{table.location}/versions/")
            commit_paths.extend([path] if is_commit else [])
            should_fail = is_commit and len(commit_paths) == publication
            if after or not should_fail:
                create_text(spark, path, text)
            if should_fail:
                raise RuntimeError("the job was stopped")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="the job was stopped"
        ):
            patch.setattr(files, "create_text", failing_create_text)
            yield

    return fail_at_commit


@pytest.fixture
def written_plans(monkeypatch, capsys, configure) -> list[str]:
    """Record the physical plan of each table write."""
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plans, save = [], DataFrameWriter.save

    def save_spy(writer: DataFrameWriter, *args) -> None:
        writer._df.explain()
        plans.append(capsys.readouterr().out)
        save(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "save", save_spy)
    return plans


@pytest.fixture
def opened(monkeypatch) -> list[str]:
    """Record the directories loaded by each table read."""
    loaded_paths, load = [], DataFrameReader.load

    def load_spy(reader: DataFrameReader, paths: list[str]) -> DataFrame:
        loaded_paths.extend(paths)
        return load(reader, paths)

    monkeypatch.setattr(DataFrameReader, "load", load_spy)
    return loaded_paths
