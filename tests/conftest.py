"""Fixtures shared by all tests."""

import pyarrow.parquet as pq
import pytest

from panelcast.session import build_session
from panelcast.sources.tables import stream_table
from tests.odd_tables import make_arrow_table

_TEST_CONF = {
    "spark.sql.shuffle.partitions": "4",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A large UTC offset and daylight saving time expose any time zone dependence.
    "spark.sql.session.timeZone": "Pacific/Auckland",
    "spark.driver.memory": "4g",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    dir_settings = ("spark.checkpoint.dir", "spark.sql.warehouse.dir")
    dir_conf = {
        setting: str(tmp_path_factory.mktemp("shared")) for setting in dir_settings
    }
    session = build_session("local[4]", {**_TEST_CONF, **dir_conf})
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that adds a file to a table's input directory and returns its stream."""

    def write_and_stream(name, rows):
        input_dir = tmp_path / name
        input_dir.mkdir(exist_ok=True)
        file_path = input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(name, rows), tmp_path / "landing")
        (tmp_path / "landing").rename(file_path)
        return stream_table(spark, name, str(input_dir), files_per_batch=1)

    return write_and_stream
