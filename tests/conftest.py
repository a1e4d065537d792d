import os
import time

import pytest
from oracle import odd_dir, sf_dir

from lumenset.session import build_session

# Collected timestamps are rendered in the process time zone; pin it so that
# values compare equal to the stored instants.
os.environ["TZ"] = "UTC"
time.tzset()

@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        ckpt = str(tmp_path_factory.mktemp("checkpoints"))
        session.sparkContext.setCheckpointDir(ckpt)
        session.conf.set("spark.checkpoint.dir", ckpt)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return sf_dir("0.001")


@pytest.fixture(scope="session")
def medium():
    return sf_dir("0.01")


@pytest.fixture(scope="session")
def odd():
    return odd_dir()
