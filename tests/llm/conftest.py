import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from matinee.llm.embedding_dedup import VECTORS_PER_CELL
from matinee.llm.groups import HOT_GROUP_ROWS
from matinee.llm.near_dedup import SHINGLES_PER_TILE
from matinee.session import override_settings
from tests.helpers import TINY_LIMITS


@pytest.fixture
def tiny_limits(spark):
    """Lower the size thresholds so small tables exercise salting, refinement and tiling."""
    llm_limits = {
        HOT_GROUP_ROWS.setting: "3",
        SHINGLES_PER_TILE.setting: "4000",
        VECTORS_PER_CELL.setting: "64",
    }
    with override_settings(spark, TINY_LIMITS | llm_limits):
        yield


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(sample) -> dict[int, str]:
    table = pq.read_table(f"{sample}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )
