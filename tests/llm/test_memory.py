"""Tests for a task's peak memory on one long synthetic text, excluding Arrow's own buffers."""

import random
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from quayside.llm.decontamination import _candidate_windows
from quayside.llm.jaccard_join import Similarity, _compute_set_features
from quayside.llm.minhash import MinHash
from quayside.llm.near_duplicates import _sketch
from quayside.llm.quality_features import text_features
from quayside.llm.term_sort import count_terms_in_long_text
from tests.llm.corpus import prose


def probe_windows(texts):
    empty_filter = SimpleNamespace(value=np.zeros(1024, np.int64))
    list(
        _candidate_windows(
            [8], empty_filter, [pa.record_batch({"identity": [1], "text": texts})]
        )
    )


WORKLOADS = {
    "leaks": (probe_windows, 25),
    "quality": (text_features, 25),
    "minhash": (lambda texts: _sketch(MinHash(), texts), 12),
    "jaccard": (lambda texts: _compute_set_features(texts, Similarity()), 12),
    "terms": (lambda texts: count_terms_in_long_text(texts[0], piece_bytes=1 << 18), 3),
}


@pytest.mark.parametrize("name", WORKLOADS)
def test_peak_memory_per_input_byte_is_bounded_for_long_text(name):
    workload, max_memory_ratio = WORKLOADS[name]
    texts = pa.array([prose(random.Random(0), 150_000) * 8])
    tracemalloc.start()
    try:
        workload(texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert texts.nbytes > 7 << 20 and peak_bytes / texts.nbytes < max_memory_ratio
