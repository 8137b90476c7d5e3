import os

import pytest

from statstar.llm.storage import tokenizer_path
from statstar.llm.vocabulary import Vocabulary

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return Vocabulary(tokenizer_path("word_bpe_49k.json"))


@pytest.fixture(scope="session")
def documents(spark):
    """A function that turns (doc_id, text) pairs into a documents table."""
    def make(rows, lang="en", source="s"):
        return spark.createDataFrame(
            [(i, t, lang, source, None if t is None else len(t)) for i, t in rows], DOCUMENT_SCHEMA)
    return make
