"""Test that the dashboard cube's distinct customer counts are exact regardless of parallelism."""

import re

from tests.support import (
    assert_matches_sql,
    get_executed_plan,
    make_ticket,
    write_dataset,
)
from ticketlake.operators import skew
from ticketlake.queries import kpis
from ticketlake.session import configured


def test_distinct_customer_count_scales_partitions_with_input_size(spark, tmp_path):
    tickets = [
        make_ticket(
            customer_id=["fleet", None, f"owner{n % 11}"][n % 3],
            market=["DE", "FR"][n % 2],
            severity=["P1", "P2", "P3", "", None][n % 5],
            category=[None, "", f"text{n}", "brakes"][n // 3 % 4],
            channel=[None, "app", "phone"][n // 7 % 3],
        )
        for n in range(100)
    ]
    data_dir = write_dataset(tmp_path, {"tickets": tickets * 2})
    with configured(spark, {skew.TASK_ROWS_SETTING: "25"}):
        cube_df = kpis.dashboard_cube(spark, str(data_dir))
    partition_counts = re.findall(
        r"hashpartitioning\(customer_id#[^)]*, (\d+)\)", get_executed_plan(cube_df)
    )
    assert max(map(int, partition_counts)) >= 40
    assert_matches_sql(cube_df, data_dir, kpis.DASHBOARD_CUBE_SQL)
