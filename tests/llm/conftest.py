import os

import pytest

from tests.conftest import require_test_data_dir
from tests.llm.corpus import build_adversarial_corpus, write_corpus


@pytest.fixture(scope="session", params=["sf0.01", "hostile", "empty"])
def corpus_dir(request, tmp_path_factory):
    """Return a directory of corpus tables: standard, adversarial (nulls, duplicates and extreme values), or empty."""
    if request.param == "sf0.01":
        return str(require_test_data_dir(request.param))
    return write_corpus(
        tmp_path_factory.mktemp(request.param),
        build_adversarial_corpus() if request.param == "hostile" else {},
    )


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
