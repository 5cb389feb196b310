"""Hand-worked edge cases: NULLs, ties, constant columns, bucket origins."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest

from ledgerlens.operators import cleaning, credit, fraud, profiling

TXN = "transaction_id string, customer_id string, transaction_date timestamp_ntz, amount double"


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def test_clean_numeric_fills_then_caps(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (None,), (100.0,)], "x double")
    out = [r.x for r in cleaning.clean_numeric(df, ["x"]).collect()]
    assert out[:4] == [1.0, 2.0, 3.0, 2.5]
    assert out[4] == pytest.approx(96.12)


def test_clean_numeric_all_null_column_stays_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    assert [r.x for r in cleaning.clean_numeric(df, ["x", "absent"]).collect()] == [None, None]


def test_risk_metrics_null_score_stays_in_denominator(spark):
    df = spark.createDataFrame(
        [(1, 550), (0, 600), (0, None), (None, 700)], "default_flag int, credit_score int"
    )
    r = credit.risk_metrics(df).first()
    assert r.default_rate == pytest.approx(1 / 3)
    assert r.avg_credit_score == pytest.approx(616.6666667)
    assert r.high_risk_proportion == 0.25


def test_correlation_pairwise_complete_and_constant_column(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0, 5.0), (2.0, None, 5.0), (3.0, 5.0, 5.0), (4.0, 4.0, 5.0)],
        "x double, y double, z double",
    )
    m = {r.feature: r for r in credit.correlation_matrix(df, ["x", "y", "z"]).collect()}
    assert m["x"].y == pytest.approx(11 / 14)
    assert m["y"].x == pytest.approx(11 / 14)
    assert m["x"].x == 1.0
    assert m["z"].z is None and m["x"].z is None and m["z"].y is None


def test_detect_anomalies_threshold_is_strict(spark):
    eleven = spark.createDataFrame([(0.0,)] * 10 + [(11.0,)], "v double")
    assert [r.v for r in fraud.detect_anomalies(eleven, ["v"]).collect()] == [11.0]
    ten = spark.createDataFrame([(0.0,)] * 9 + [(10.0,)], "v double")
    assert fraud.detect_anomalies(ten, ["v"]).count() == 0
    const = spark.createDataFrame([(1.0,)] * 5, "v double")
    assert fraud.detect_anomalies(const, ["v"]).count() == 0
    single = spark.createDataFrame([(1.0,)], "v double")
    assert fraud.detect_anomalies(single, ["v"]).count() == 0


def test_amount_anomalies_keeps_score(spark):
    rows = [(f"T{i}", "C1", ts("2024-01-01 00:00:00"), 0.0) for i in range(10)]
    rows.append(("T10", "C1", ts("2024-01-01 00:00:00"), 11.0))
    out = fraud.amount_anomalies(spark.createDataFrame(rows, TXN)).collect()
    assert len(out) == 1 and out[0].amount_zscore == pytest.approx(3.015113, rel=1e-6)


def _velocity_rows(spark):
    return spark.createDataFrame(
        [
            ("T1", "C1", ts("2024-01-01 10:00:00"), 10.0),
            ("T2", "C1", ts("2024-01-01 10:59:59"), 30.0),
            ("T3", "C1", ts("2024-01-01 11:00:00"), 5.0),
            ("T4", "C2", ts("2024-01-01 10:30:00"), None),
            ("T5", None, ts("2024-01-01 10:15:00"), 7.0),
        ],
        TXN,
    )


def test_velocity_metrics_buckets_and_null_sums(spark):
    out = sorted(tuple(r) for r in fraud.velocity_metrics(_velocity_rows(spark)).collect())
    assert out == [
        ("C1", ts("2024-01-01 10:00:00"), 2, 40.0, 20.0),
        ("C1", ts("2024-01-01 11:00:00"), 1, 5.0, 5.0),
        ("C2", ts("2024-01-01 10:00:00"), 1, 0.0, None),
    ]


def test_velocity_threshold_and_zero_threshold(spark):
    df = _velocity_rows(spark)
    filtered = [tuple(r) for r in fraud.velocity_metrics(df, "1H", 10).collect()]
    assert filtered == [("C1", ts("2024-01-01 10:00:00"), 1, 30.0, 30.0)]
    assert fraud.velocity_metrics(df, "1H", 0).count() == 3


def test_velocity_counts_counts_amounts(spark):
    out = {(r.customer_id, r.window_start): r.amount_count for r in fraud.velocity_counts(_velocity_rows(spark)).collect()}
    assert out[("C2", ts("2024-01-01 10:00:00"))] == 0


@pytest.mark.parametrize(
    "width,label,expected",
    [
        ("7H", "window_start", ts("2024-01-01 07:00:00")),
        ("W", "week_end", date(2024, 1, 7)),
        ("M", "month_end", date(2024, 1, 31)),
    ],
)
def test_velocity_bucket_labels(spark, width, label, expected):
    df = spark.createDataFrame([("T1", "C1", ts("2024-01-01 08:00:00"), 1.0)], TXN)
    assert fraud.velocity_metrics(df, width).first()[label] == expected


def test_weekly_bucket_sunday_belongs_to_its_own_week(spark):
    df = spark.createDataFrame(
        [("T1", "C1", ts("2024-01-07 23:59:59"), 1.0), ("T2", "C1", ts("2024-01-08 00:00:00"), 1.0)],
        TXN,
    )
    out = sorted(r.week_end for r in fraud.velocity_metrics(df, "W").collect())
    assert out == [date(2024, 1, 7), date(2024, 1, 14)]


def test_high_risk_merchants_limits_are_inclusive(spark):
    rows = [("A", i, 1 if i == 0 else 0) for i in range(10)]
    rows += [("B", i, 1) for i in range(9)]
    rows += [("C", i, 0) for i in range(10)]
    df = spark.createDataFrame(
        [(m, f"{m}{i}", f) for m, i, f in rows],
        "merchant_category string, transaction_id string, fraud_flag int",
    )
    out = [r.merchant_category for r in fraud.high_risk_merchants(df, 10, 0.1).collect()]
    assert out == ["A"]


def test_geographic_patterns_single_row_and_null_location(spark):
    df = spark.createDataFrame(
        [("T1", "L1", 10.0, 1), ("T2", None, 5.0, 0)],
        "transaction_id string, location string, amount double, fraud_flag int",
    )
    out = fraud.geographic_patterns(df).collect()
    assert len(out) == 1 and out[0].amount_std is None


def test_segment_rounding_is_half_even_on_binary_value(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (0.545,)], "v double")
    from ledgerlens.functions.columns import round_half_even

    out = [r.r for r in df.select(round_half_even("v", 2).alias("r")).collect()]
    assert out == [0.12, 1.01, 0.55]


def test_histogram_edges_and_empty_bins(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,), (None,)], "amount double")
    out = {r.bin: r.row_count for r in profiling.histogram(df, "amount", 50).collect()}
    assert len(out) == 50
    assert {b for b, n in out.items() if n} == {0, 25, 49}
    assert sum(out.values()) == 3


def test_histogram_constant_and_empty_column(spark):
    const = spark.createDataFrame([(3.0,), (3.0,)], "amount double")
    rows = profiling.histogram(const, "amount", 50).collect()
    assert rows[0].bin_start == 2.5 and sum(r.row_count for r in rows) == 2
    empty = spark.createDataFrame([(None,)], "amount double")
    assert profiling.histogram(empty, "amount", 50).count() == 0


def test_describe_matches_pandas_style_summary(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (100.0,)], "x double")
    out = {r.stat: r.x for r in fraud.describe(df, ["x"]).collect()}
    assert out["50%"] == 2.5 and out["25%"] == 1.75 and out["count"] == 4.0
    assert out["std"] == pytest.approx((7205 / 3) ** 0.5)


@pytest.mark.parametrize(
    "text,expected,valid",
    [
        (None, None, True),
        ("{'a': True, 'b': None}", {"a": True, "b": None}, True),
        ('{"a": [1, {"b": "x"}]}', {"a": [1, {"b": "x"}]}, True),
        ("[1]", "[1]", True),
        ("a=1", "a=1", True),
        ("{'a': f()}", None, False),
        ("{'a': 0.5", None, False),
        ('{"a": NaN}', None, False),
        ("{1, 2}", None, False),
    ],
)
def test_normalize_features(spark, text, expected, valid):
    df = spark.createDataFrame([("P1", text)], "prediction_id string, model_features string")
    r = cleaning.normalize_features(df).first()
    assert r.is_valid is valid
    if expected is None:
        assert r.features_json is None
    else:
        assert json.loads(r.features_json) == expected


def test_double_text_round_trip_form(spark):
    from ledgerlens.functions.columns import double_text

    vals = [45.2, 1e7, 1234567.25, 1e16, 1.5e-5, 0.001, -3.0, 123456.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    out = [r.t for r in df.select(double_text("v").alias("t")).collect()]
    assert out == [repr(v) for v in vals]


def test_quality_report_flags_high_cardinality(spark):
    df = spark.createDataFrame(
        [(f"T{i}", "same", i) for i in range(20)], "id string, kind string, n int"
    )
    r = profiling.quality_report(df).first()
    assert (r.row_count, r.column_count, r.score, r.issues) == (20, 3, 95, ["High cardinality in id"])


@pytest.mark.parametrize("least_sketched", [1_000_000, 1])
def test_exact_quantiles_match_spark_percentile(spark, least_sketched):
    import random

    from pyspark.sql import functions as F

    from ledgerlens.operators.quantiles import exact_quantiles

    rng = random.Random(5)
    rows = [(rng.choice("abc"), rng.choice([None, rng.random() * 100, float(rng.randint(0, 9))])) for _ in range(3000)]
    rows += [("a", 7.0)] * 1000
    df = spark.createDataFrame(rows, "g string, x double")
    qs = [0.0, 0.1, 0.25, 0.5, 0.9, 0.99, 1.0]
    got = {r.g: r for r in exact_quantiles(df, "x", qs, ["g"], bucket_rows=20, least_sketched=least_sketched).collect()}
    want = df.groupBy("g").agg(
        F.count("x").alias("n"), *[F.percentile("x", q).alias(f"q{i}") for i, q in enumerate(qs)]
    )
    for r in want.collect():
        assert got[r.g].n == r.n
        for i in range(len(qs)):
            assert got[r.g][f"q{i}"] == pytest.approx(r[f"q{i}"], rel=1e-12)


def test_exact_quantiles_sort_only_values_near_the_ranks(spark, monkeypatch):
    from pyspark.sql import functions as F

    from ledgerlens.operators import quantiles

    searched = []
    plain = quantiles.running_totals

    def watched(counts, *args, **kwargs):
        searched.append(counts.count())
        return plain(counts, *args, **kwargs)

    monkeypatch.setattr(quantiles, "running_totals", watched)
    df = spark.range(200_000).selectExpr("CAST(pmod(xxhash64(id), 150000) AS DOUBLE) AS x")
    want = df.agg(*[F.percentile("x", q) for q in (0.5, 0.99)]).first()
    assert tuple(quantiles.exact_quantiles(df, "x", [0.5, 0.99], least_sketched=10_000).first())[1:] == tuple(want)
    assert len(searched) == 1 and searched[0] < 5_000

    # Ranges that miss the wanted ranks are noticed.
    monkeypatch.setattr(quantiles, "RANK_MARGIN", -0.02)
    assert tuple(quantiles.exact_quantiles(df, "x", [0.5, 0.99], least_sketched=10_000).first())[1:] == tuple(want)
    assert len(searched) == 3 and searched[2] > 100_000


def test_exact_quantiles_of_weighted_values(spark):
    from ledgerlens.operators.quantiles import exact_quantiles

    df = spark.createDataFrame([(1.0, 2), (3.0, 1), (2.0, 1), (9.0, 0)], "x double, w long")
    r = exact_quantiles(df, "x", [0.5], weight="w").first()
    # values 1, 1, 2, 3: the median is 1.5
    assert (r.n, r.q0) == (4, 1.5)
    empty = spark.createDataFrame([(None,)], "x double")
    assert exact_quantiles(empty, "x", [0.5]).count() == 0


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_with_hot_keys_equals_plain_join(spark, how):
    from ledgerlens.operators.joins import hot_keys, lookup_join

    facts = spark.createDataFrame(
        [("HOT", i) for i in range(300)] + [("C2", 1), ("C3", 2), (None, 3), (None, 4), ("GONE", 5)],
        "customer_id string, v int",
    )
    lookup = spark.createDataFrame([("HOT", "x"), ("C2", "y"), ("C3", None)], "customer_id string, seg string")
    hot, pairs = hot_keys(facts, "customer_id", ["customer_id", "v"], hot_fraction=0.1, min_hot_rows=2)
    assert hot == [r[0] for r in facts.where("customer_id = 'HOT' AND v = 0").selectExpr("xxhash64(customer_id)").collect()]
    assert pairs == [] and hot_keys(facts.limit(0), "v", "customer_id") == [[], []]
    got = lookup_join(facts, lookup, "customer_id", how, hot=hot, salt_buckets=16)
    want = facts.join(lookup, "customer_id", how)
    assert sorted(map(str, got.select(*want.columns).collect())) == sorted(map(str, want.collect()))


def test_utilization_bands_percent_absurd_and_conflicting_records(spark):
    apps = spark.createDataFrame(
        [
            ("a", 1), ("a", 0), ("a", None),  # unlabelled row is left out
            ("b", 1),  # 45.2 percent: band 0.4
            ("c", 0),  # absurd utilization: NULL band
            ("d", 1),  # records in two bands: NULL band
            ("e", 0),  # repeated records in one band, one of them NULL
            ("f", 1),  # no bureau record: NULL band
            (None, 0),  # NULL customer: NULL band
            ("g", 0),  # exactly 1.5 is still a fraction: band 1.5
        ],
        "customer_id string, default_flag int",
    )
    bureau = spark.createDataFrame(
        [
            ("a", 0.3), ("b", 45.2), ("c", 1200.0), ("d", 0.2), ("d", 0.35),
            ("e", 0.41), ("e", None), ("e", 0.49), ("g", 1.5), (None, 0.1), ("h", float("nan")),
        ],
        "customer_id string, credit_utilization double",
    )
    out = {
        r.band_start: (r.band_end, r.applications, r.defaults, r.default_rate)
        for r in credit.default_rate_by_utilization_band(apps, bureau, 10).collect()
    }
    assert out[0.3] == (0.4, 2, 1, 0.5)
    assert out[0.4] == (0.5, 2, 1, 0.5)
    assert out[1.5] == (1.6, 1, 0, 0.0)
    assert out[None] == (None, 4, 2, 0.5)
    assert sum(v[1] for v in out.values()) == 9
