from __future__ import annotations

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, write_documents
from tests.support import data_folder


@pytest.fixture(params=["given", "odd", "empty"])
def corpus(request, tmp_path):
    """Return a corpus directory: sample data, edge cases with sparse IDs, or an empty table."""
    if request.param == "given":
        return data_folder("sf0.001")
    if request.param == "empty":
        return write_documents(tmp_path, [])
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(12_000),
        *(generate_text(90, seed % 30) for seed in range(1, 40)),
    ]
    return write_documents(
        tmp_path, texts, ids=[(-2) ** power for power in range(len(texts))]
    )
