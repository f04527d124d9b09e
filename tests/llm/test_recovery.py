"""Tests that results are unchanged when the first attempt of every Python task fails."""

import random

import pytest
from pyspark import TaskContext

from quayside.llm import queries
from tests.llm.corpus import apply_random_edits, prose, write_corpus
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rng = random.Random(0)
    texts = [prose(rng, num_words) for num_words in [200] * 30 + [6000]]
    texts += [apply_random_edits(rng, text, 1) for text in texts[:10]] + texts[-5:]
    docs = [(doc_id, text, "s") for doc_id, text in enumerate(texts)]
    pages = [(page_id, None, text) for page_id, text in enumerate(texts)]
    return write_corpus(tmp_path_factory.mktemp("corpus"), docs, pages=pages)


@pytest.mark.parametrize(
    "query",
    [
        queries.token_store_checksums,
        queries.archived_pages,
        queries.near_duplicate_components,
    ],
)
def test_task_retries_are_idempotent(spark, folder, monkeypatch, query):
    if "," not in spark.sparkContext.master:
        pytest.skip("the session does not try a task again")
    expected = collect_sorted_rows(query(spark, folder))
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", flaky_map_in_arrow)
    assert collect_sorted_rows(query(spark, folder)) == expected
