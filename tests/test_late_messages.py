"""The late-message report against SQL and on a feed with known late rows."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.conftest import as_rows, duck_for
from toxtally.plans.message_jobs import late_message_report_job
from toxtally.streaming import messages


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, folder):
    found = late_message_report_job(spark, f"{data_root}/{folder}")
    expected = duck_for(f"{data_root}/{folder}").execute(messages.LATE_MESSAGES_SQL).fetchall()
    assert as_rows(found.collect()) == as_rows(expected) and expected


def test_known_late_rows(spark):
    def at(hour, minute=0):
        return datetime(2024, 1, 1, hour, minute)

    # Made-up feed: the hour from 1:00 closes when the message written at 3:00 arrives, at 3:10.
    feed = [(at(1, 5), at(1, 6)), (at(3), at(3, 10)), (at(1, 7), at(3, 10)), (at(1, 8), at(3, 11)), (at(1, 8), at(3, 11))]
    rows = spark.createDataFrame(feed, "created_at timestamp, received_at timestamp")
    found = {r.num_deliveries: (r.num_late, r.closed_at) for r in messages.late_message_report(rows).collect()}
    assert found == {4: (2, at(3, 10)), 1: (0, None)}
    assert messages.late_message_report(rows.limit(0)).count() == 0
