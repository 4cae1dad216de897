import pyarrow.parquet as pq
import pytest

from tarnmill.llm.batches import BATCH_BYTES_CONFIG_KEY

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "words",
    "row",
    "text_hash",
    "document",
    "count",
    "_slot",
    "pivot",
    "odd.name",
)


@pytest.fixture(scope="session")
def documents(frame):
    """Create a documents DataFrame from texts or `(id, text)` pairs, adding conflicting columns."""

    def make_documents(docs):
        pairs = [
            doc if isinstance(doc, tuple) else (n, doc) for n, doc in enumerate(docs)
        ]
        extra_ddl = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMN_NAMES)
        records = [(*pair, "web", *CONFLICTING_COLUMN_NAMES) for pair in pairs]
        return frame(records, f"doc_id bigint, text string, source string, {extra_ddl}")

    return make_documents


@pytest.fixture(scope="session")
def table(sf_dir):
    """Read a table from the test dataset as a list of dictionaries."""
    return lambda name: pq.read_table(f"{sf_dir}/{name}.parquet").to_pylist()


@pytest.fixture(scope="session")
def corpus(table):
    """Return the test dataset's document texts, keyed by `doc_id`."""
    return {row["doc_id"]: row["text"] for row in table("documents")}


@pytest.fixture
def tiny_batches(configure):
    configure({BATCH_BYTES_CONFIG_KEY: "200"})
