from __future__ import annotations

from dataclasses import replace

from tests.support import assert_rows_equal, count_rows_shuffled
from yardlake.jobs.medallion import FACT_ROUTE
from yardlake.queries.inputs import QueryInputs


def test_backfill_loads_bronze_and_silver_in_one_shuffle(spark, warehouse, archives):
    history_df = QueryInputs(spark, archives["small"]).history()
    route = replace(FACT_ROUTE, derived=())
    assert (
        count_rows_shuffled(spark, lambda: route.backfill(history_df, warehouse))
        < 1.2 * history_df.count()
    )
    assert_rows_equal(warehouse.read(route.bronze), history_df)
