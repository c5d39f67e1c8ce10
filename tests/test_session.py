"""Session helpers and policy loading."""

import pytest

from meterbill.policy import BillingPolicy
from meterbill.session import shared_dir, stored


def test_policy_rejects_unknown_settings():
    with pytest.raises(ValueError, match="unknown policy settings"):
        BillingPolicy.from_dict({"cutover_day": 26, "cut_over_day": 25})
    policy = BillingPolicy.from_dict({"gen1_locations": ["central"], "category_columns": [["Compute", "f_compute"]]})
    assert policy.gen1_locations == ("central",) and policy.category_columns == (("Compute", "f_compute"),)


def test_stored_tables_live_in_the_shared_folder(spark):
    df = spark.range(5).selectExpr("id", "id * 2 AS twice")
    kept = stored(df.where("id > 1"), "test-table")
    assert sorted(r.twice for r in kept.collect()) == [4, 6, 8]
    def path_of(uri: str) -> str:
        return "/" + uri.split(":", 1)[-1].lstrip("/") if uri.startswith("file:") else uri

    assert all(path_of(f).startswith(path_of(shared_dir(spark))) for f in kept.inputFiles())
    assert "Range" not in kept._jdf.queryExecution().optimizedPlan().toString()
