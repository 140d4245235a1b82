from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from shockframe.session import build_session
from tests.odd_feeds import generate_edge_case_rows
from tests.support import force_large_scale_code_paths, write_feeds


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        # The tests run hundreds of tiny plans, on which the optimising JIT compiler never pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # Hadoop forks a process for every local file it creates, and checksum files would double that overhead.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        # Use a time zone with DST, because results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a small data directory of edge-case rows."""
    return write_feeds(tmp_path_factory.mktemp("odd"), generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a data directory of empty tables."""
    return write_feeds(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["small", "large"])
def either_scale(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test twice: once with the defaults and once with the large-scale code paths forced."""
    if request.param == "small":
        yield
    else:
        with force_large_scale_code_paths(spark):
            yield
