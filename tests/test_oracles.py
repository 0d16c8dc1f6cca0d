"""Every batch job against its DuckDB statement, on the sf0.01 tables and the odd tables."""

import pytest

from compare import assert_same, duck
from ledgerlens.oracles import ORACLE_SQL
from ledgerlens.plans import jobs

# Streaming jobs need their input laid out as arrival files first. Jobs on the
# monthly snapshots are checked on the smallest tables (their SQL states every month).
MONTHLY = ["profile_history_monthly", "churn_training_set", "profile_feature_drift"]
BATCH = sorted(n for n in ORACLE_SQL if hasattr(jobs, f"{n}_job") and n not in MONTHLY)


@pytest.mark.parametrize("name", BATCH)
def test_job_matches_sql(spark, sf001, name):
    assert_same(getattr(jobs, f"{name}_job")(spark, sf001), duck(sf001), ORACLE_SQL[name])


@pytest.mark.parametrize("name", BATCH)
def test_job_matches_sql_on_odd_rows(spark, data_root, name):
    folder = data_root.rstrip("/") + "/odd"
    assert_same(getattr(jobs, f"{name}_job")(spark, folder), duck(folder), ORACLE_SQL[name])


@pytest.mark.parametrize("name", MONTHLY)
def test_monthly_job_matches_sql(spark, sf0001, name):
    assert_same(getattr(jobs, f"{name}_job")(spark, sf0001), duck(sf0001), ORACLE_SQL[name])
