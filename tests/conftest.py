"""Spark sessions for the tests.

The table folders come from ``$TEST_DATA_DIR`` (the folder holding ``sf0.001``,
``sf0.01``, ``sf0.1`` and ``odd``).
"""

from __future__ import annotations

import os
import sys
import time

import pytest
from pyspark.sql import SparkSession

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    os.environ["TZ"] = "UTC"
    time.tzset()
    # Python workers import the package from the repository, as --py-files would ship it.
    os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (ROOT, os.environ.get("PYTHONPATH")) if p)
    if ROOT not in sys.path:
        sys.path.insert(0, ROOT)
    session = (
        SparkSession.builder.master("local[4]")
        .appName("quotelake-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
