"""Jobs without SQL, checked against exact computations and their laws."""

from __future__ import annotations

import pytest
from cedolino.plans import issuing
from tests.conftest import data_root


@pytest.fixture(params=["sf0.01", "sf0.1"])
def folder(request):
    return f"{data_root()}/{request.param}"


def test_rendered_policies_are_stored_in_one_table(spark, sf0001):
    files = issuing.render_policies(spark, sf0001).inputFiles()
    assert files and len({f.rsplit("/", 1)[0] for f in files}) == 1
    assert not any(f.startswith(f"file://{sf0001}") for f in files)
