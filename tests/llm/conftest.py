import os
from pathlib import Path

import pytest

# Python workers import the library by the same path as the tests.
_ROOT = str(Path(__file__).resolve().parents[2])
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [_ROOT, os.environ.get("PYTHONPATH")]))


@pytest.fixture(scope="session")
def table(spark):
    """Makes a documents table of (doc_id, text) rows, with further columns named like the operators' own."""
    def make(rows, columns="doc_id long, text string"):
        return spark.createDataFrame(rows, columns).selectExpr(
            "*", "'x' AS run", "'y' AS component", "0 AS n", "'z' AS label", "1 AS part", "'q' AS queue", "2 AS start")

    return make
