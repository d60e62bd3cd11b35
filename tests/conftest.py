import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

from pricemarts.schemas import PRICE_TABLE
from pricemarts.session import JOB_CONF


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]").appName("pricemarts-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false"))
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf0001(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.01"


def price_rows(spark, rows):
    """Price-table rows from (ticker, date, open, high, low, close[, volume[, adjusted]])."""
    out = []
    for r in rows:
        ticker, day, o, h, lo, c = r[:6]
        vol = r[6] if len(r) > 6 else 1000
        adj = r[7] if len(r) > 7 else None
        dec = lambda v: None if v is None else Decimal(str(v)).quantize(Decimal("0.0001"))
        out.append((dt.date.fromisoformat(day), ticker, dec(o), dec(h), dec(lo), dec(c), dec(adj), vol,
                    dt.datetime(2024, 1, 1)))
    return spark.createDataFrame(out, PRICE_TABLE)


@pytest.fixture()
def make_prices(spark):
    return lambda rows: price_rows(spark, rows)
