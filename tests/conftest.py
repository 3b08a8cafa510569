"""Shared fixtures: a local Spark session, sample data, and a small retail dataset of edge cases."""

import pytest

from tests.odd_chain import write_edge_case_dataset
from tests.support import get_sample_dir, session_settings, start_session
from tillcast.limits import ALL_LIMITS


@pytest.fixture(scope="session")
def spark():
    return start_session()


@pytest.fixture(scope="session")
def sample():
    """Return the path to the sample dataset, which covers twelve stores over three years."""
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_chain(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd_chain")
    write_edge_case_dataset(data_dir)
    return str(data_dir)


@pytest.fixture
def as_on_a_cluster(spark):
    """Force the large-data code paths on small inputs: disable broadcasts and spread ranges across tasks."""
    settings = {
        **{limit.setting: "0" for limit in ALL_LIMITS},
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield
