"""Test that sensor fault ranking aggregates on the executors rather than the driver."""

from unittest.mock import patch

from roadflow.models import faults


def test_fleet_baseline_does_not_collect_percentile_sketches_to_driver(spark):
    symptom_exprs = (f"double(id = 7) AS {name}" for name in faults.SYMPTOM_SCALES)
    sensors_df = spark.range(0, 40, 1, 4).selectExpr(
        "string(id) AS sensor_id", "100L AS readings", *symptom_exprs
    )
    dataframe_cls = type(sensors_df)
    with patch.object(
        dataframe_cls, "observe", autospec=True, side_effect=dataframe_cls.observe
    ) as observe_spy:
        ranks = dict(
            faults.rank_faults(sensors_df).select("sensor_id", "fault_rank").collect()
        )
    assert ranks == {str(i): 1 if i == 7 else 2 for i in range(40)}
    assert "percentile_approx" not in str(observe_spy.call_args_list)
