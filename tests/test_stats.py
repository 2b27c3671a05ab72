"""Test statistics agree with values worked out by hand from their formulas."""

import math

import pytest
from pyspark.sql import functions as F

from feedlens.functions.stats import normal_two_sided_p, student_t_two_sided_p
from feedlens.operators.experiments import mann_whitney_by, welch_by

CONTROL = [0.1, 0.2, 0.2, 0.3, 0.4]
TREATMENT = [0.2, 0.35, 0.5, 0.6]


@pytest.fixture()
def sample(spark):
    rows = [(1, "control", v) for v in CONTROL] + [(1, "treatment", v) for v in TREATMENT]
    rows += [(2, "control", None), (2, "treatment", 1.0)]
    return spark.createDataFrame(rows, "exp_id int, arm string, value double")


def test_welch_matches_hand_values(sample):
    r = {x["exp_id"]: x for x in welch_by(sample, "value").collect()}
    one = r[1]
    assert one["t"] == pytest.approx(-1.703314, abs=1e-6)
    assert one["df"] == pytest.approx(4.954955, abs=1e-6)
    assert one["p_value"] == pytest.approx(0.149770, abs=1e-6)
    assert one["effect"] == pytest.approx(sum(TREATMENT) / 4 - sum(CONTROL) / 5)
    assert r[2]["t"] is None and r[2]["p_value"] is None and r[2]["n_control"] == 0


def test_mann_whitney_matches_hand_values(sample):
    r = {x["exp_id"]: x for x in mann_whitney_by(sample, "value").collect()}
    assert r[1]["u"] == pytest.approx(4.0)
    assert r[1]["z"] == pytest.approx(1.370250, abs=1e-6)
    assert r[1]["p_value"] == pytest.approx(0.170609, abs=1e-6)
    assert r[2]["p_value"] is None


def test_mann_whitney_u_law_and_range_split(spark):
    # Many distinct values with ties, split over several rank ranges.
    rows = [(1, "control" if i % 3 else "treatment", float(i % 17) / 4) for i in range(600)]
    df = spark.createDataFrame(rows, "exp_id int, arm string, value double")
    swapped = df.withColumn("arm", F.when(F.col("arm") == "control", "treatment").otherwise("control"))
    a = mann_whitney_by(df, "value", ranges=5).first()
    b = mann_whitney_by(swapped, "value", ranges=5).first()
    assert a["u"] + b["u"] == pytest.approx(a["n_control"] * a["n_treatment"])
    c = [v for _, arm, v in rows if arm == "control"]
    t = [v for _, arm, v in rows if arm == "treatment"]
    brute = sum(1.0 if x > y else 0.5 if x == y else 0.0 for x in c for y in t)
    assert a["u"] == pytest.approx(brute)
    assert mann_whitney_by(df, "value", ranges=1).first()["u"] == pytest.approx(brute)


def test_p_value_functions(spark):
    r = spark.range(1).select(student_t_two_sided_p(F.lit(2.0), F.lit(10.0)).alias("t"),
                              normal_two_sided_p(F.lit(1.96)).alias("z")).first()
    assert r["t"] == pytest.approx(0.0733880, abs=1e-6)
    assert r["z"] == pytest.approx(math.erfc(1.96 / math.sqrt(2)), abs=1e-12)
