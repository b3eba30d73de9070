import os

import pytest

from editlife.operators.groups import MIN_HOT_ROWS_SETTING
from editlife.session import get_session, session_settings
from tests import made_up_wiki

HOT_KEY_SETTINGS = {
    MIN_HOT_ROWS_SETTING: "12",
    "spark.sql.session.timeZone": "Pacific/Kiritimati",
}


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("editlife tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def hot_spark(spark):
    """Yield the session with a hot-key threshold low enough to split small groups, and a time zone far from UTC."""
    with session_settings(spark, HOT_KEY_SETTINGS):
        yield spark


@pytest.fixture(scope="session")
def tiny_data():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def small_data():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    """Create a data folder with edge cases and skew: one page and one contributor each have a third of the edits."""
    return made_up_wiki.write_data_folder(
        tmp_path_factory.mktemp("odd"), made_up_wiki.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return made_up_wiki.write_data_folder(tmp_path_factory.mktemp("empty"), {})
