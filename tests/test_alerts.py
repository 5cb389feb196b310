"""Authentication rules on transactions made up so that each rule fires and stays quiet."""

import pytest

from ledgerlens.operators.alerts import RULES, alert_precision, stepped_up_auth_flags
from ledgerlens.sources.tables import TRANSACTIONS, raw_schema
from ledgerlens.streaming import auth_alerts
from ledgerlens.streaming.runner import file_stream
from tests.cards import card_days


@pytest.fixture(scope="module")
def cards(spark):
    return spark.createDataFrame(sum(card_days(), []), raw_schema(TRANSACTIONS))


def test_each_rule_flags_its_rows_only(cards):
    flags = stepped_up_auth_flags(cards, all_rows=True).collect()
    hits = {rule: {r.transaction_id for r in flags if r[rule]} for rule in RULES}
    assert len(flags) == cards.count()
    assert hits == {
        "high_risk_location": {"risky", *(f"a{i}" for i in range(1, 202, 2))},
        "unusual_amount": {"large"},
        "velocity_breach": {f"b{i}" for i in range(11)},
        "new_category": {"new"},
    }


def test_every_rule_has_a_precision_row(cards):
    got = {r.rule: (r.flagged, r.frauds, r.precision) for r in alert_precision(cards).collect()}
    assert got == {
        "high_risk_location": (102, 21, pytest.approx(21 / 102)),
        "unusual_amount": (1, 0, 0.0),
        "velocity_breach": (11, 0, 0.0),
        "new_category": (1, 0, 0.0),
    }
    quiet = {r.rule: (r.flagged, r.precision) for r in alert_precision(cards.where("transaction_id = 'new'")).collect()}
    assert quiet == dict.fromkeys(RULES, (0, None))


def test_alert_batches_carry_no_arrival_order(spark, tmp_path, monkeypatch):
    spark.createDataFrame(card_days()[0], raw_schema(TRANSACTIONS)).write.parquet(f"{tmp_path}/cards")
    read = []
    monkeypatch.setattr(auth_alerts, "run_to_end", lambda stream, *_: read.append(stream.columns))
    auth_alerts.auth_alerts(file_stream(spark, f"{tmp_path}/cards", TRANSACTIONS), f"{tmp_path}/alerts")
    assert len(read) == 2 and "_arrival" not in read[0]
