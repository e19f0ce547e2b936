"""Tests that job results are unaffected by repeated loss of executor shuffle output."""

import pytest

from postledger.jobs import folder_jobs
from postledger.statements import load_statement
from tests.support.faults import losing_shuffle_output
from tests.support.results import assert_same_rows, sql


@pytest.mark.parametrize(
    "name",
    [
        "daily_backfill",
        "event_detail",
        "frequency_fatigue",
        "group_subscription_history",
        "message_status_upsert",
        "stream_campaign_counters",
    ],
)
def test_lost_shuffle_output_is_recomputed(spark, awkward_dir, as_if_large, name):
    with losing_shuffle_output(spark, every_seconds=0.5):
        actual = folder_jobs()[name](spark, awkward_dir).toArrow()
    assert_same_rows(actual, sql(awkward_dir, load_statement(name)))
