import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark():
    from tidings.session import build_session

    session = build_session("local[4]", "tidings-tests", {"spark.sql.shuffle.partitions": "4"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def tables():
    """Folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def texts(spark, values):
    """A (doc_id, text) frame from a list of texts."""
    return spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "doc_id string, text string")


def run_text(df_fn, spark, values, **kw):
    out = df_fn(texts(spark, values), "text", **kw).orderBy("doc_id").collect()
    return [r.text for r in sorted(out, key=lambda r: int(r.doc_id))]
