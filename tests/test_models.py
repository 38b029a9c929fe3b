"""Model jobs judged on held-out rows of the sf0.01 tables.

Both models train on tickets opened before the cut-off date and score the
later ones; each must beat the constant guess taken from the training rows.
"""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from slaspark.plans import models, report

CUTOFF = dt.date(2023, 1, 1)


@pytest.fixture(scope="module")
def sla_report(spark, sf01):
    return report.sla_case_report(spark, sf01).cache()


def _later(sla_report):
    return sla_report.where(F.col("open_date") >= F.lit(CUTOFF)).select("case_id", "assistant_id", "compliance", "business_days")


def test_compliance_model_beats_training_rate(spark, sf01, sla_report):
    scored = models.compliance_risk_model(spark, sf01)
    assert scored.columns == ["case_id", "assistant_id", "p_comply"]
    later = _later(sla_report)
    assert scored.count() == later.count()
    assert scored.dropDuplicates(["case_id", "assistant_id"]).count() == scored.count()
    assert scored.where((F.col("p_comply") < 0) | (F.col("p_comply") > 1) | F.col("p_comply").isNull()).count() == 0

    rate = sla_report.where(F.col("open_date") < F.lit(CUTOFF)).agg(F.avg("compliance")).first()[0]
    eps = 1e-12
    judged = later.join(scored, ["case_id", "assistant_id"])
    assert judged.count() == later.count()

    def log_loss(p):
        q = F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps))
        return F.avg(-(F.col("compliance") * F.log(q) + (1 - F.col("compliance")) * F.log(1 - q)))

    model_loss, base_loss = judged.agg(log_loss(F.col("p_comply")), log_loss(F.lit(rate))).first()
    assert math.isfinite(model_loss)
    assert model_loss < base_loss


def test_resolution_days_model_beats_training_median(spark, sf01, sla_report):
    scored = models.resolution_days_model(spark, sf01)
    assert scored.columns == ["case_id", "assistant_id", "predicted_days"]
    later = _later(sla_report)
    judged = later.join(scored, ["case_id", "assistant_id"])
    assert judged.count() == later.count() == scored.count()

    train_days = sorted(r[0] for r in sla_report.where(F.col("open_date") < F.lit(CUTOFF)).select("business_days").collect())
    median = train_days[(len(train_days) - 1) // 2]
    model_mae, base_mae = judged.agg(
        F.avg(F.abs(F.col("predicted_days") - F.col("business_days"))),
        F.avg(F.abs(F.lit(float(median)) - F.col("business_days"))),
    ).first()
    assert model_mae < base_mae
