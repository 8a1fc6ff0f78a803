"""History, profiling and feature jobs agree with their plain-SQL statements."""

import pytest

from fencepost.plans import history as hp
from fencepost.plans import model as mp
from tests.compare import assert_same

CASES = [
    (hp.history_load, hp.TYPED_HISTORY_SQL),
    (hp.history_daypart, hp.HISTORY_DAYPART_SQL),
    (hp.human_movement_rows, hp.HUMAN_MOVEMENT_SQL),
    (hp.movement_by_daypart, hp.MOVEMENT_BY_DAYPART_SQL),
    (hp.history_column_info, hp.HISTORY_COLUMN_INFO_SQL),
    (hp.history_describe, hp.HISTORY_DESCRIBE_SQL),
    (hp.history_correlation, hp.HISTORY_CORRELATION_SQL),
    (hp.history_histogram, hp.HISTORY_HISTOGRAM_SQL),
    (hp.history_pair_density, hp.HISTORY_PAIR_DENSITY_SQL),
    (hp.movement_rule_confusion, hp.MOVEMENT_RULE_CONFUSION_SQL),
    (hp.movement_rule_report, hp.MOVEMENT_RULE_REPORT_SQL),
    (mp.assemble_features, mp.ASSEMBLED_FEATURES_SQL),
    (mp.standard_scaled_features, mp.STANDARD_SCALED_SQL),
    (mp.minmax_scaled_features, mp.MINMAX_SCALED_SQL),
    (mp.single_feature_auc, mp.SINGLE_FEATURE_AUC_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_matches_sql(spark, job, sql, which, odd, sf001):
    d = odd if which == "odd" else sf001
    assert_same(job(spark, d), d, sql, rel=1e-7, abs_=1e-9)
