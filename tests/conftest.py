"""Shared SparkSession and dataset fixtures."""

import pytest

from daybook import Lake
from daybook.frames import create_small_df
from daybook.schemas import CURATED_EVENT_SCHEMA, TIMESTAMP, schema
from tests.awkward import generate_edge_case_tables, write_dataset
from tests.support import get_sample_dir, start_session

FULL_EVENT_SCHEMA = schema(CURATED_EVENT_SCHEMA, landed_at=TIMESTAMP)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("checkpoints"))


@pytest.fixture(scope="session")
def datasets(tmp_path_factory):
    return {
        "sample": get_sample_dir("sf0.001"),
        "larger": get_sample_dir("sf0.01"),
        "awkward": write_dataset(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
        ),
        "empty": write_dataset(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from dicts, using the event schema by default."""
    return lambda rows, df_schema=FULL_EVENT_SCHEMA: create_small_df(
        spark, list(rows), df_schema
    )


@pytest.fixture
def lake(spark, tmp_path):
    return Lake.at(spark, str(tmp_path))
