from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_documents(sample_folder: Path) -> list[dict]:
    return pq.read_table(sample_folder / "documents.parquet").to_pylist()
