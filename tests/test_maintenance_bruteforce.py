"""Maintenance jobs against straightforward step-by-step versions of the same rules."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarterdeck.operators import models
from quarterdeck.plans import maintenance
from quarterdeck.sources.tables import read_table
from tests.helpers import scale_root

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_replay_daily_incremental_matches_a_plain_daily_loop(spark, data_dir, scale):
    root = scale_root(data_dir, scale)
    raw = read_table(spark, root, "raw_companyfacts")
    mark = read_table(spark, root, "financial_facts").agg(F.max("period_end_date")).first()[0]
    mark = mark or maintenance.maintenance.DATE_FLOOR
    days = sorted(r[0] for r in raw.select("batch_date").distinct().collect())
    want = Counter()
    for day in days:
        cands = models.quarterly_facts(models.dedupe_facts(models.stage_company_facts(raw.filter(F.col("batch_date") <= day))))
        rows = [r for r in cands.collect() if r.period_end_date is not None and r.period_end_date > mark]
        for r in rows:
            want[(r.cik, r.concept, r.period_end_date, r.value, day)] += 1
        if rows:
            mark = max(mark, max(r.period_end_date for r in rows))
    got = Counter(
        (r.cik, r.concept, r.period_end_date, r.value, r.appended_on)
        for r in maintenance.replay_daily_incremental(spark, root).collect()
    )
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_snapshot_company_history_matches_the_rules(spark, data_dir, scale):
    root = scale_root(data_dir, scale)
    state = {
        r.cik: (r.company_name, r.filed)
        for r in models.company_state(models.stage_submissions(read_table(spark, root, "raw_submissions"))).collect()
    }
    history = [r.asDict() for r in read_table(spark, root, "company_snapshot").collect()]
    open_by_cik = {h["cik"]: h for h in history if h["valid_to"] is None}
    want = []
    for h in history:
        row = dict(h)
        s = state.get(h["cik"])
        if h["valid_to"] is None and s and s[1] is not None and h["filed"] is not None and s[1] > h["filed"]:
            row["valid_to"] = s[1]
        want.append(row)
    for cik, (name, filed) in state.items():
        o = open_by_cik.get(cik)
        if filed is not None and (o is None or (o["filed"] is not None and filed > o["filed"])):
            want.append({"cik": cik, "company_name": name, "filed": filed, "updated_at": filed, "valid_from": filed, "valid_to": None})

    def key(r):
        return (r["cik"], r["company_name"], r["filed"], r["valid_from"], r["valid_to"])

    got = [r.asDict() for r in maintenance.snapshot_company_history(spark, root).collect()]
    assert Counter(map(key, got)) == Counter(map(key, want))
    assert len({r["scd_id"] for r in got}) == len(got)
    assert all(sum(1 for r in got if r["cik"] == c and r["valid_to"] is None) <= 1 for c in {r["cik"] for r in got})


@pytest.mark.parametrize("scale", SCALES)
def test_restatement_impact_matches_plain_python(spark, data_dir, scale):
    from quarterdeck.plans import facts

    root = scale_root(data_dir, scale)
    groups = {}
    for r in models.stage_company_facts(read_table(spark, root, "raw_companyfacts")).collect():
        if r.concept in ("us-gaap:Revenues", "us-gaap:SalesRevenueNet") and r.filed and r.value is not None and r.period_end_date:
            groups.setdefault((r.cik, r.concept, r.unit and r.unit.upper(), r.period_end_date), []).append(r)
    want = Counter()
    for key, rows in groups.items():
        order = sorted(rows, key=lambda r: (r.filed, r.accn or "", r.value))
        first, last = order[0], order[-1]
        n = len({r.accn for r in rows if r.accn is not None})
        want[(*key, first.filed, first.value, last.filed, last.value, last.value - first.value, n)] += 1
    got = Counter(tuple(r) for r in facts.restatement_impact(spark, root).collect())
    assert got == want
