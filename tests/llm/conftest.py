"""Shared data directory fixtures for the corpus tests."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def empty_corpus_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    for table in ("documents", "labels", "pages", "embeddings"):
        schema = pq.read_schema(Path(small_dir, f"{table}.parquet"))
        pq.write_table(schema.empty_table(), data_dir / f"{table}.parquet")
    return str(data_dir)
