import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from fluebook.llm.queries import END_ID, TOKENIZER_FILE
from fluebook.llm.tokenizing import TextEncoder


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def encoder(spark) -> TextEncoder:
    return TextEncoder.from_file(spark, TOKENIZER_FILE, END_ID)


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that calls the tokenizer directly and appends ``END_ID``."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    )
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins so that small tables are joined like large ones."""
    config_key = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(config_key, "-1")
    yield
    spark.conf.unset(config_key)
