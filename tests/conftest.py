import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
os.environ["PYTHONPATH"] = ROOT + os.pathsep + os.environ.get("PYTHONPATH", "")


@pytest.fixture(scope="session")
def spark():
    from tarmac.session import build_session
    scratch = tempfile.mkdtemp(prefix="tarmac-test-")
    session = build_session("tarmac-tests", master="local[4]", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": scratch})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="tarmac-case-")


TABLES = ["roads", "historical_speeds", "incidents", "weather", "truck_profiles", "deliveries",
          "assignments", "metric_samples", "polls", "vertices", "triangles", "incident_events"]


def duckdb_over(folder):
    """A DuckDB connection with every table of ``folder`` as a view under its name."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(sf01):
    return duckdb_over(sf01)


@pytest.fixture(scope="session")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="session")
def duck_odd(odd):
    return duckdb_over(odd)


def normalize(rows, digits=6):
    """Rows as sorted tuples with floats rounded and timezones dropped."""
    import datetime
    out = []
    for r in rows:
        vals = []
        for v in r:
            if hasattr(v, "to_pydatetime"):
                v = v.to_pydatetime()
            if isinstance(v, float):
                v = round(v, digits)
            elif isinstance(v, datetime.datetime) and v.tzinfo is not None:
                v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)
