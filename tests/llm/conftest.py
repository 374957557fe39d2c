"""Tasks import the library, wherever the tests are started from."""

import pytest

from cohortlens.llm.shipping import ship_library


@pytest.fixture(autouse=True, scope="session")
def library_in_tasks(spark):
    ship_library(spark)
