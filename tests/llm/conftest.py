import os

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from wearline.llm.queries import VOCABULARY_FILE, load_production_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return load_production_vocabulary()


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


@pytest.fixture(scope="session")
def sample_docs(sample_dir) -> list[tuple[int, str]]:
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
