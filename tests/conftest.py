import json
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from duelstat.runtime import build_session, ensure_checkpoint_dir
from duelstat.sources.catalog import load_map_catalog


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[8]", "duelstat-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="duelstat-tests-"))
    return session


EVENT_DDL = "id bigint, ts bigint, event_type string, user_id string, event_data string"


def event(eid, ts, kind, user, payload=None):
    """One raw event row; ``payload`` is a dict serialised as JSON, or raw text."""
    if isinstance(payload, dict):
        payload = json.dumps(payload)
    return (eid, ts, kind, user, payload)


def events_df(spark, rows):
    return spark.createDataFrame(rows, EVENT_DDL)


def catalog(spark, maps):
    return load_map_catalog(spark.createDataFrame(maps, "map_id string, map_name string"))
