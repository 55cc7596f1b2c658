"""Test that jobs handle empty input tables."""

import pytest

from namesift.plans.catalogue import list_jobs
from tests.support.compare import collect_sorted_rows
from tests.support.sweep import run_selected_jobs

EMPTY_INPUT_TOTALS = {
    "approx_fqdn_entropy": [(None, 0, 0.0)],
    "dns_packet_total": [(0,)],
    "fqdn_entropy": [(0, 0, 0, 0.0, 0.0)],
    "source_name_information": [(0, 0.0, 0.0, 0.0, 0.0, 0.0)],
    "src_qname_entropy": [(0, 0, 0.0)],
}


@pytest.fixture(scope="module")
def outcomes(request, spark, empty_dir):
    return run_selected_jobs(request, spark, empty_dir)


@pytest.mark.parametrize("job", list_jobs().values())
def test_empty_input_returns_no_rows_or_zero_totals(outcomes, job):
    assert collect_sorted_rows(outcomes[job].result()) == EMPTY_INPUT_TOTALS.get(
        job.__name__, []
    )
