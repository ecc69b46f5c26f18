"""Corpus fixtures: directories containing a ``documents`` table, registered as a DuckDB view."""

from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from civitome.llm.queries import VOCABULARY_FILE
from civitome.llm.tokens import Vocabulary
from tests.llm.corpus import FIELDS, make_edge_case_documents
from tests.support import Tables, make_arrow_table


class Corpus(Tables):
    def __init__(self, data_dir: Path):
        self.dir = str(data_dir)
        self.db = duckdb.connect()
        self.db.register("documents", pq.read_table(data_dir / "documents.parquet"))

    @classmethod
    def of(cls, data_dir: Path, rows: list[tuple]) -> "Corpus":
        (data_dir / "documents.parquet").mkdir()
        for part in range(3):
            pq.write_table(
                make_arrow_table(FIELDS, rows[part::3]),
                data_dir / "documents.parquet" / f"{part}.parquet",
            )
        return cls(data_dir)

    def texts(self) -> dict[int, str]:
        return dict(
            self.rows(
                "SELECT doc_id, coalesce(text, '') FROM documents ORDER BY doc_id"
            )
        )


@pytest.fixture(scope="session")
def sample_corpus(sample_tables):
    return Corpus(Path(sample_tables.dir))


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return Corpus.of(tmp_path_factory.mktemp("odd-corpus"), make_edge_case_documents())


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return Corpus.of(tmp_path_factory.mktemp("empty-corpus"), [])


@pytest.fixture(params=["sample", "odd", "empty"])
def corpus(request):
    """Parametrize over the sample corpus, the edge-case corpus (large-scale config) and an empty corpus."""
    if request.param == "odd":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_corpus")


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.named(VOCABULARY_FILE, end_id=7)


@pytest.fixture(scope="session")
def plain_ids(vocabulary):
    """Return a function that encodes text to token ids directly with the tokenizer, adding no special tokens."""
    tokenizer = Tokenizer.from_file(vocabulary.path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
