import os
from pathlib import Path

import pytest

from tests.llm.corpora import make_edge_case_documents, generate_text, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    benchmark = [generate_text(3, 25), "two words", None, "", "?!", "语言"]
    return write_corpus(
        tmp_path_factory.mktemp("odd corpus"), make_edge_case_documents(), benchmark
    )


@pytest.fixture(params=["odd", "sample"])
def corpus_dir(request) -> str:
    """Return a corpus directory: edge-case documents with large-table settings, or the smallest sample dataset."""
    if request.param == "sample":
        return str(request.getfixturevalue("data_root") / "sf0.001")
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue("odd_corpus")


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return Path(os.environ["TOKENIZER_DIR"])
