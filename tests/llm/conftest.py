from __future__ import annotations

import pytest

from tillhouse.llm.queries import default_tokenizer, read_table


@pytest.fixture(scope="session")
def tables(data_dir) -> str:
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def generated_texts(spark, tables) -> dict[int, str]:
    return dict(
        read_table(spark, tables, "documents").select("doc_id", "text").collect()
    )


@pytest.fixture(scope="session")
def tokenizer():
    return default_tokenizer()
