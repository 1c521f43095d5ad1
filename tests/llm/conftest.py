import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_documents(sample_dir: str) -> list[dict]:
    return (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )


@pytest.fixture(scope="session")
def sample_texts(sample_documents: list[dict]) -> list[tuple[int, str]]:
    return [(row["doc_id"], row["text"]) for row in sample_documents]
