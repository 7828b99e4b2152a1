import contextlib
import io
import os
import sys

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="session")
def small_tables(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture
def written_plans(monkeypatch):
    """The plan of every DataFrame that the test writes as Parquet."""
    plans, write = [], DataFrameWriter.parquet

    def noted(writer, *args, **options):
        with contextlib.redirect_stdout(io.StringIO()) as plan:
            writer._df.explain()
        plans.append(plan.getvalue())
        return write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    return plans
