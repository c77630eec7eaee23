import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table from (doc_id, text) pairs or full rows."""

    def make(rows, schema="doc_id long, text string, lang string, source string, n_chars long"):
        full = [r if len(r) > 2 else (*r, "en", "site", len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, schema)

    return make
