"""Job parameters on the command line."""

import pytest

from cedolino.__main__ import day, main


def test_days_in_either_form():
    assert day("9/1/26") == day("2026-09-01") == "2026-09-01"
    for wrong in ("13/1/26", "2026-02-30", "9/1/2026", "yesterday"):
        with pytest.raises(ValueError):
            day(wrong)


def test_parameter_that_a_job_lacks_is_refused(sf0001):
    with pytest.raises(SystemExit):
        main(["load_tariffs", "--tables", sf0001, "--start", "2026-10-01"])
