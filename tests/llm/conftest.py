import pytest

from rewardloom.session import build_session

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def spark():
    return build_session("local[4]", app_name="rewardloom-tests", shuffle_partitions=4)


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents from (id, text) pairs; the texts of these tests are made up."""

    def build(rows):
        return spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in rows], SCHEMA)

    return build
