"""The history report covers every open request, those without history included."""

from tourcast.operators import periods
from tourcast.plans.report_jobs import product_history_report_query
from tourcast.tables import read_table


def test_every_open_request_is_reported(spark, small):
    wanted = {(r.request_id, r.site, r.uid) for r in
              periods.open_requests(read_table(spark, small, "report_requests")).collect()}
    report = product_history_report_query(spark, small).collect()
    assert len(report) == len(wanted) and {(r.request_id, r.site, r.uid) for r in report} == wanted
    for r in report:
        if r.rows:
            assert r.first_date <= r.last_date and r.min_price <= r.mean_price <= r.max_price
            assert 0 < r.top_category_share <= 1 and r.best_position <= r.mean_position
        else:
            assert r.mean_price is None and r.top_category is None
