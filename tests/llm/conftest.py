"""Table and vocabulary fixtures for the corpus operator tests."""

from __future__ import annotations

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from lakesync.llm.vocabulary import Vocabulary, load_vocabulary
from tests.llm.corpus import SCHEMA, edge_case_rows
from tests.support import sample_dir


@pytest.fixture
def docs(frame) -> Callable[..., DataFrame]:
    """Return a factory that builds a documents DataFrame from rows, with any extra columns set to 'mine'."""
    return lambda rows, *extra_columns: frame(SCHEMA, *rows).withColumns(
        dict.fromkeys(extra_columns, lit("mine"))
    )


@pytest.fixture(scope="session")
def byte_bpe() -> Vocabulary:
    return load_vocabulary("byte_bpe_50k.json")


@pytest.fixture(params=["sample", "odd", "empty"])
def corpus_dir(request: pytest.FixtureRequest, frame, tmp_path, monkeypatch) -> str:
    """Return the directory of the sample, edge-case or empty corpus tables.

    The sample uses a small slice size so that tasks process many slices, as they do on large datasets.
    """
    if request.param == "sample":
        monkeypatch.setattr("lakesync.llm.arrays.SLICE_BYTES", 10_000)
        return sample_dir("sf0.001")
    nan, inf = float("nan"), float("inf")
    vectors = [
        (0, [1.0, 0.5]),
        (1, [1.0, 0.5]),
        (1, [1.0, 0.5]),
        (2, [0.5, 1.0]),
        (2, [-1.0, 0.0]),
        (20, [0.0, 0.0]),
    ]
    invalid_vectors = [
        (None, [1.0, 1.0]),
        (3, None),
        (4, [None, 1.0]),
        (5, [nan, 1.0]),
        (40, [inf, 1.0]),
    ]
    tables = {
        "documents": (SCHEMA, edge_case_rows()),
        "labels": (
            "doc_id long, quality int",
            [(4, 1), (4, 1), (5, 1), (5, 0), (1, 0), (8, 0), (None, 1), (6, None)],
        ),
        "embeddings": (
            "vec_id long, embedding array<float>",
            vectors + invalid_vectors,
        ),
    }
    for name, (schema, rows) in tables.items():
        frame(schema, *(rows if request.param == "odd" else [])).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    return str(tmp_path)


@pytest.fixture
def corpus(spark, corpus_dir) -> list[tuple]:
    """Return the ``(doc_id, text)`` pairs of the documents in ``corpus_dir``."""
    return list(
        map(
            tuple,
            spark.read.parquet(f"{corpus_dir}/documents.parquet")
            .select("doc_id", "text")
            .collect(),
        )
    )
