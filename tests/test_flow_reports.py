"""Report semantics on small made-up flows: thresholds, odd rates, NULL order, ties, hot keys."""

from __future__ import annotations

from decimal import Decimal

from flowmart.plans import flow_reports as reports
from flowmart.streaming.jobs import CLEANED_FLOW_SCHEMA

FIELDS = [f.name for f in CLEANED_FLOW_SCHEMA.fields]


def flows(spark, rows, partitions: int = 3):
    """Cleaned flow rows from dicts; omitted fields are NULL, attack_cat defaults to 'Normal'."""
    full = []
    for r in rows:
        r = {"attack_cat": "Normal", "label": 0, **r}
        full.append(tuple(r.get(c) for c in FIELDS))
    return spark.createDataFrame(full, CLEANED_FLOW_SCHEMA).repartition(partitions)


def test_thresholds_are_strict(spark):
    rows = (
        [{"dstip": "d5", "srcip": "s", "label": 1, "attack_cat": "DoS"}] * 5
        + [{"dstip": "d6", "srcip": "s", "label": 1, "attack_cat": "DoS"}] * 6
        + [{"service": "svc50", "proto": "p100"}] * 50
        + [{"service": "svc51", "proto": "p100"}] * 50
        + [{"service": "svc51", "proto": "q"}]
        + [{"srcip": "a", "label": 1, "sbytes": 100}, {"srcip": "b", "label": 1, "sbytes": 99},
           {"srcip": "c", "label": None, "sbytes": 1}, {"srcip": "d", "label": 1, "sbytes": None}]
    )
    df = flows(spark, rows)
    assert [r.dstip for r in reports.targeted_destinations(df).collect()] == ["d6"]
    assert [r.service for r in reports.high_risk_services(df).collect()] == ["svc51"]
    assert [r.proto for r in reports.exploited_protocols(df).collect()] == []
    assert [(r.srcip, r.total_connections) for r in reports.small_payload_attackers(df).collect()] == [("b", 1)]


def test_exploited_protocols_rate_is_always_100_unless_true_rate(spark):
    df = flows(spark, [{"proto": "tcp", "dur": 1.0, "sbytes": 1, "dbytes": 2}] * 101)
    row = reports.exploited_protocols(df).first()
    assert row.attack_rate == Decimal("100.00") and row.attack_count == 0
    assert reports.exploited_protocols(df, true_rate=True).first().attack_rate == Decimal("0.00")


def test_unique_attackers_counts_benign_sources_and_lists_normal(spark):
    rows = [{"dstip": "d", "srcip": "x", "label": 1, "attack_cat": "Exploits"}] * 6 + [{"dstip": "d", "srcip": "y"}]
    row = reports.targeted_destinations(flows(spark, rows)).first()
    assert row.unique_attackers == 2 and row.attack_types == "Exploits, Normal"
    assert row.attack_rate == Decimal("85.71")


def test_null_durations_sort_first(spark):
    rows = [{"proto": "slow", "dur": 5.0}] * 101 + [{"proto": "none", "dur": None}] * 101
    got = [(r.proto, r.average_duration, r.stdev_duration) for r in reports.protocol_durations(flows(spark, rows)).collect()]
    assert got == [("none", None, None), ("slow", Decimal("5.0000"), 0)]


def test_ties_at_k_go_to_the_lower_key(spark):
    rows = [{"srcip": s, "label": 1} for s in ["b", "a", "c"] for _ in range(2)] + [{"srcip": None, "label": 1}] * 2
    got = [r.srcip for r in reports.suspicious_sources(flows(spark, rows), k=2).collect()]
    assert got == ["a", "b"]
    all_rows = [r.srcip for r in reports.suspicious_sources(flows(spark, rows), k=10).collect()]
    assert all_rows == ["a", "b", "c", None]


def test_results_do_not_depend_on_partitioning_with_a_hot_source(spark):
    rows = [{"srcip": "hot", "dstip": "d1", "label": 1, "sbytes": 7, "attack_cat": "Generic", "stime": 3600.0}] * 300
    rows += [{"srcip": f"s{i % 37}", "dstip": f"d{i % 5}", "label": i % 2, "sbytes": i, "stime": float(i * 97)}
             for i in range(600)]
    one, many = flows(spark, rows, 1), flows(spark, rows, 9)
    for report in (reports.suspicious_sources, reports.top_senders, reports.targeted_destinations,
                   reports.attacks_by_hour, reports.attack_distribution, reports.flow_daily_summary):
        assert [tuple(r) for r in report(one).collect()] == [tuple(r) for r in report(many).collect()]
