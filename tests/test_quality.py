import pytest

from tests.conftest import assert_same_rows, duck
from tillcast.plans import quality as Q
from tillcast.sql import statement


@pytest.mark.parametrize("sql_name,job", [("load_quality_audit", Q.load_quality_audit_table),
                                          ("store_gap_audit", Q.store_gap_audit_table)])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, sql_name, job):
    tables = f"{data_root}/{folder}"
    assert_same_rows(job(spark, tables), duck(tables), statement("tillcast.plans", sql_name))


def test_model_store_errors_cover_scored_stores(spark, sf001):
    per_store = Q.model_store_errors(spark, sf001).collect()
    from tillcast.plans.forecasting import fixed_model_backtest
    pooled = fixed_model_backtest(spark, sf001).first()
    assert sum(r.n for r in per_store) == pooled.n
    assert sum(r.mae * r.n for r in per_store) / pooled.n == pytest.approx(pooled.mae)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_promo_lift_matches_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_same_rows(Q.promo_lift_estimate(spark, tables), duck(tables),
                     statement("tillcast.plans", "promo_lift_estimate"))
