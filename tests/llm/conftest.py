import os
from pathlib import Path

import pytest

ROOT = str(Path(__file__).parents[2])
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))


@pytest.fixture(scope="session")
def documents(spark):
    """A table of documents with clashing extra columns, from (doc_id, text) or (doc_id, text, source)."""

    def make(*rows):
        full = [(r[0], r[1], r[2] if len(r) > 2 else "a", 7, True) for r in rows]
        return spark.createDataFrame(full, "doc_id long, text string, source string, n_words int, kept boolean")

    return make
