import pytest

from tests.odd_tables import generate_edge_case_tables
from tests.support import write_tables
from tillmart.session import build_session, override_settings

# Lower the hot-key and wide-group thresholds and disable broadcasting,
# so that small test tables exercise the code paths meant for very large ones.
LARGE_SCALE_CONF = {
    "spark.tillmart.hotKeyRows": "2",
    "spark.tillmart.wideGroupItems": "2",
    "spark.tillmart.broadcastBytes": "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Tests run many short jobs that finish before the optimising JIT compiler pays off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_huge(spark):
    with override_settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def no_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
