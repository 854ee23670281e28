"""Shared data fixtures for the corpus analysis tests."""

import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text


@pytest.fixture(scope="session")
def corpus_dir(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory with the sf0.01 documents and labels, plus edge-case texts and one very long text."""
    output_dir = tmp_path_factory.mktemp("corpus")
    base_docs = pq.read_table(data_root / "sf0.01/documents.parquet")
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[:6], generate_text("long", 60_000)]
    extra_docs = pa.Table.from_pylist(
        [{"doc_id": -1 - i, "text": text} for i, text in enumerate(texts)],
        base_docs.schema,
    )
    (output_dir / "documents.parquet").mkdir()
    for part_index, part in enumerate((base_docs[:400], base_docs[400:], extra_docs)):
        pq.write_table(part, output_dir / f"documents.parquet/{part_index}.parquet")
    shutil.copyfile(data_root / "sf0.01/labels.parquet", output_dir / "labels.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def corpus(corpus_dir: str) -> dict[int, dict]:
    """Return the documents in `corpus_dir` joined with their labels, keyed and sorted by `doc_id`."""
    docs, labels = (
        pq.read_table(f"{corpus_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    return {
        row["doc_id"]: row
        for row in docs.join(labels, "doc_id").sort_by("doc_id").to_pylist()
    }
