import pytest

from cohortcast.session import create_local_df
from tests.llm.corpus import DOCUMENT_SCHEMA, make_text


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """Reduce shuffle partitions. Corpus jobs have many short stages, so task startup dominates on small inputs."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture
def no_documents(spark):
    return create_local_df(spark, [], DOCUMENT_SCHEMA)


@pytest.fixture
def unruly_ids(spark):
    """Return documents with null, duplicate and boundary IDs, and the expected text per ID after deduplication."""
    text = make_text("unruly", 60)
    rows = [
        (None, text, None),
        (7, "a", "x"),
        (7, "b" + text, "y"),
        (-(2**63), text, "x"),
        (-(2**63), text, "x"),
    ]
    rows += [(2**63 - 1, None, None), (2**63 - 1, text, None)]
    return create_local_df(spark, rows, DOCUMENT_SCHEMA), {
        -(2**63): text,
        7: "b" + text,
        2**63 - 1: text,
    }
