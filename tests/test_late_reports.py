import re
from datetime import datetime, timedelta

from starmart.streaming.jobs import newest_before


def test_arrivals_are_ordered_within_their_hour(spark):
    start = datetime(2024, 3, 1, 7, 30)
    rows = [(start + timedelta(minutes=7 * i), (i * 37) % 50 + i // 9) for i in range(60)]
    found = newest_before(spark.createDataFrame(rows, "ingested_at timestamp, _max int"))
    before = {r.ingested_at: r._before for r in found.collect()}
    assert before == {t: max((m for u, m in rows if u < t), default=None) for t, _ in rows}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    by_arrival = [x for x in plan.splitlines() if "Window [" in x and "ingested_at" in x]
    assert by_arrival and all(re.search(r"\], \[_hour#\d+L?\], \[ingested_at", x) for x in by_arrival)
