"""Results must survive executor loss, which discards all shuffle output and cached blocks."""

import pytest

from evenmark.jobs import JOBS
from tests.helpers import assert_matches_sql, simulate_executor_loss


@pytest.mark.parametrize(
    "name", ["panel_report_chart", "entry_history", "reviewer_pools"]
)
def test_result_is_recomputed_from_shared_storage(crowded, awkward_dir, name):
    result_df = JOBS[name](crowded, awkward_dir)
    result_df.collect()
    simulate_executor_loss(crowded)
    assert_matches_sql(result_df, name, awkward_dir)
