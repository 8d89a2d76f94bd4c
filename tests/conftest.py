import os

import pytest

from tagscope.session import build_session
from tests.odd_tables import EDGE_CASE_TABLES, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tagscope-tests",
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(spark, tmp_path_factory.mktemp("odd"), EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(spark, tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module", params=["data_dir", "odd_dir", "empty_dir"])
def any_dir(request) -> str:
    """Parametrize over the generated, handwritten edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def csv_dir(tmp_path_factory) -> str:
    """Write CSV files with five ratings and five tags, small enough to verify the report by hand."""
    folder = tmp_path_factory.mktemp("csv")
    (folder / "ratings.csv").write_text(
        "userId,movieId,rating,timestamp\r\n"
        "1,10,4.0,1000\r\n1,20,5.0,2000\r\n1,30,3.0,3000\r\n2,10,2.0,4000\r\n3,20,4.5,5000\r\n"
    )
    (folder / "tags.csv").write_text(
        "userId,movieId,tag,timestamp\r\n"
        "1,10,Dark Comedy,1100\r\n1,10,dark,1300\r\n2,10,Sci-Fi,3900\r\n3,20,,5100\r\n3,30,orphan,9000\r\n"
    )
    return str(folder)
