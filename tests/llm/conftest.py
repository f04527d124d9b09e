import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of tokenizer files")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture
def many_small_tasks(configure):
    """Disable shuffle partition coalescing and use small Arrow batches."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 5,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
        }
    )
