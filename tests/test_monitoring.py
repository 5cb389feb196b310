"""Drift of model inputs equals its definition, on all pairs of distributions."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import date

from ledgerlens.operators.monitoring import dated_payloads, input_drift
from ledgerlens.operators.quantiles import running_totals
from ledgerlens.plans.monitoring_jobs import run_model_input_drift
from tests.compare import assert_same_rows

SCHEMA = "prediction_id string, model_version string, prediction_date date, model_features string"


def expected_drift(rows) -> list[tuple]:
    """The same table from the definition, one value at a time."""
    values, payloads = defaultdict(list), defaultdict(int)
    for version, month, features in rows:
        payloads[version, month] += 1
        for key, value in features.items():
            if isinstance(value, (int, float)) and not isinstance(value, bool):
                values[version, key, month].append(float(value))
    out = []
    for (version, key, month), own in values.items():
        first = values[version, key, min(m for v, k, m in values if (v, k) == (version, key))]

        def share(sample, x):
            return sum(y <= x for y in sample) / len(sample)

        drift = max(abs(share(own, x) - share(first, x)) for x in {*own, *first})
        missing = 1 - len(own) / payloads[version, month]
        out.append((version, key, month, len(own), missing, sum(own) / len(own), drift))
    return out


def test_drift_of_odd_payloads(spark):
    # Made-up payloads: JSON and Python notation, repeats, non-numbers and no payload at all.
    rows = [
        ("a", "v1", date(2025, 1, 3), '{"x": 1, "y": true, "z": "7"}'),
        ("a", "v1", date(2025, 1, 3), '{"x": 1, "y": true, "z": "7"}'),
        ("b", "v1", date(2025, 1, 30), "{'x': 2.5, 'y': None}"),
        ("c", "v1", date(2025, 3, 1), '{"x": 2.5, "late": -1e-3}'),
        ("d", "v1", date(2025, 3, 2), '{"x": 123456789012345678901234567890, "y": [1]}'),
        ("e", "v1", date(2025, 3, 2), "{}"),
        ("f", "v1", None, '{"x": 99}'),
        ("g", "v1", date(2025, 3, 2), "x=1"),
        ("h", "v1", date(2025, 3, 2), None),
        ("i", "v2", date(2025, 4, 1), '{"x": 0.0}'),
        ("j", "v2", date(2025, 4, 1), '{"x": -0.0}'),
    ]
    result = input_drift(dated_payloads(spark.createDataFrame(rows, SCHEMA)))
    jan, mar, apr = (date(2025, m, 1) for m in (1, 3, 4))
    assert_same_rows(
        [tuple(r) for r in result.collect()],
        [
            ("v1", "x", jan, 2, 0.0, 1.75, 0.0),
            ("v1", "x", mar, 2, 1 / 3, 123456789012345678901234567890 / 2, 0.5),
            ("v1", "late", mar, 1, 2 / 3, -0.001, 0.0),
            ("v2", "x", apr, 2, 0.0, 0.0, 0.0),
        ],
    )
    assert input_drift(dated_payloads(spark.createDataFrame([], SCHEMA))).count() == 0


def test_drift_over_a_feed_equals_its_definition(spark, sf0001):
    from ledgerlens.operators.cleaning import parse_dates
    from ledgerlens.sources.tables import PREDICTIONS, read_raw

    payloads = dated_payloads(parse_dates(read_raw(spark, sf0001, PREDICTIONS), ["prediction_date"]))
    rows = [(r.model_version, r.month, json.loads(r.features_json)) for r in payloads.collect()]
    result = run_model_input_drift(spark, sf0001)
    assert_same_rows([tuple(r) for r in result.collect()], expected_drift(rows))


def test_running_totals_over_many_buckets(spark):
    rows = spark.range(1000).selectExpr("id % 3 AS k", "CAST(id AS double) AS v", "id % 7 - 3 AS n")
    running, _ = running_totals(rows, ["k"], "v", "n", bucket_rows=90)
    seen = defaultdict(int)
    for k, v, n, total in sorted((r.k, r.v, r.n, r["_cum"]) for r in running.collect()):
        seen[k] += n
        assert total == seen[k]
    assert running.select("_bucket").distinct().count() > 3
