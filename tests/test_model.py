"""The post-fire NO2 model: held-out accuracy on rows the test builds with a
known relation, and no worse than the mean on the study's own pairs."""

from __future__ import annotations

import datetime as dt
import math
import random

from ashfall.plans import model


def _rmse(rows, baseline=None):
    test = [r for r in rows if r.split == "test"]
    if baseline is None:
        return math.sqrt(sum((r.actual - r.predicted) ** 2 for r in test) / len(test))
    return math.sqrt(sum((r.actual - baseline) ** 2 for r in test) / len(test))


def _mean_train(rows):
    train = [r for r in rows if r.split == "train"]
    return sum(r.actual for r in train) / len(train)


def test_learns_a_known_relation(spark):
    # Made-up pairs: after-fire NO2 is twice the before-fire NO2 plus a little noise.
    rng = random.Random(3)
    rows = []
    for fire in range(400):
        pre = rng.uniform(5, 40)
        post = 2 * pre + rng.gauss(0, 1)
        facts = (fire, dt.date(2014, 5, 2 + fire % 28), "California", 10.0 + fire, "B", "Lightning",
                 34.0 + fire / 1000, -118.0)
        rows.append(facts + (-3, pre, pre, pre, pre))
        rows.append(facts + (3, post, post, post, post))
    schema = ("Fire_ID long, start_date date, Fire_State string, FIRE_SIZE double, FIRE_SIZE_CLASS string, "
              "STAT_CAUSE_DESCR string, LATITUDE double, LONGITUDE double, date_diff_fire_pollution int, "
              "so2_aqi double, no2_aqi double, co_aqi double, o3_aqi double")
    scored = model.post_fire_aqi_model(spark.createDataFrame(rows, schema)).collect()
    assert _rmse(scored) < 0.3 * _rmse(scored, _mean_train(scored))


def test_no_worse_than_the_mean_on_study_pairs(spark, sf_mid):
    scored = model.post_fire_aqi_model_job(spark, sf_mid).collect()
    assert {r.split for r in scored} == {"train", "test"}
    assert _rmse(scored) <= 1.1 * _rmse(scored, _mean_train(scored))
