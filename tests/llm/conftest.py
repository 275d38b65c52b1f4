import pytest
from tokenizers import Tokenizer

from barflow.llm import html_extraction, line_dedup
from barflow.llm.vocabulary import TokenizerFile
from barflow.operators import skew


@pytest.fixture(scope="session")
def tokenizer() -> TokenizerFile:
    return TokenizerFile.load()


@pytest.fixture(scope="session")
def library(tokenizer) -> Tokenizer:
    return Tokenizer.from_str(tokenizer.definition)


@pytest.fixture(scope="session")
def library_ids(library):
    return lambda text: library.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    """Run a test with both join strategies: broadcast for small inputs, shuffle for inputs too large to broadcast."""
    if request.param == "shuffled":
        monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", -1)
        monkeypatch.setattr(line_dedup, "MAX_BROADCAST_POSITIONS", -1)
        monkeypatch.setattr(html_extraction, "MAX_BROADCAST_BYTES", -1)
