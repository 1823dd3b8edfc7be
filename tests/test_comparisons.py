"""Comparisons of before/after changes against their result SQL and a plain version."""

from __future__ import annotations

import pandas as pd
import pytest

from ashfall.plans import comparisons, fire_reports, study
from tests.oracle import assert_same

CASES = [
    (comparisons.placebo_study_job, comparisons.PLACEBO_STUDY_SQL),
    (comparisons.near_far_change_job, comparisons.NEAR_FAR_CHANGE_SQL),
    (comparisons.pollution_episodes_job, comparisons.POLLUTION_EPISODES_SQL),
    (comparisons.restated_findings_job, comparisons.RESTATED_FINDINGS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same(job(spark, folder), folder, sql)


def test_complexes_count_each_reading_once(spark, sf_mid):
    pairs = study.study_pairs(spark, sf_mid).select(
        "Fire_ID", "_c0", "Date_Local", "distance_miles", "co_aqi", "no2_aqi", "o3_aqi", "so2_aqi").toPandas()
    complexes = fire_reports.fire_complexes_job(spark, sf_mid).toPandas()
    starts = fire_reports.clean_fires_job(spark, sf_mid).select("Fire_ID", "start_date").toPandas()
    first = complexes.merge(starts, on="Fire_ID").groupby("complex_id")["start_date"].min()
    rows = (pairs.merge(complexes, on="Fire_ID").sort_values("distance_miles")
            .drop_duplicates(["complex_id", "_c0"]))
    rows["offset"] = [(day - first[c]).days for day, c in zip(rows["Date_Local"], rows["complex_id"])]
    rows["band"] = rows["distance_miles"].map(lambda d: "Under 10 miles" if d < 10 else "10-50 miles")
    found = comparisons.fire_complex_exposure_job(spark, sf_mid).toPandas().set_index(["complex_id", "distance_category"])
    want = rows.groupby(["complex_id", "band"])
    assert len(found) == want.ngroups and found["readings"].sum() == len(rows)
    for key, group in want:
        whole = rows[rows["complex_id"] == key[0]]
        for p in ("co", "no2", "o3", "so2"):
            change = (whole[whole["offset"].between(1, 7)][f"{p}_aqi"].mean()
                      - whole[whole["offset"].between(-7, -1)][f"{p}_aqi"].mean())
            for got, expected in ((found.loc[key, f"avg_{p}_aqi"], group[f"{p}_aqi"].mean()),
                                  (found.loc[key, f"{p}_change"], change)):
                assert pd.isna(expected) == pd.isna(got) and (pd.isna(got) or got == pytest.approx(expected))
