"""Property checks over generated inputs: deduplication against a plain Python version (so it
cannot depend on input order), and history invariants over random sequences of runs."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarterdeck.operators import maintenance, models
from quarterdeck.schemas import HISTORY, RAW_FACTS

UNITS = ["USD", "usd", "USD/shares", "usd/shares", "EUR", None]
DATES = ["2023-03-31", "2023-06-30", "2023", "2023-02-30", None]
FILED = ["2023-05-01", "2023-08-01", "2024-01-15", "", None]
FORMS = ["10-Q", "10-K", "10-K/A", "8-K", None]
PERIODS = ["Q1", "Q2", "FY", None]

raw_rows = st.lists(
    st.tuples(
        st.sampled_from(["0000000001", "0000000002"]),
        st.sampled_from(["t", "T"]),
        st.sampled_from(["us-gaap:Revenues", "x:Other"]),
        st.sampled_from(UNITS),
        st.sampled_from(DATES),
        st.sampled_from(["1", "2.5", "n/a", None]),
        st.sampled_from(["a", "b"]),
        st.sampled_from([2023, None]),
        st.sampled_from(PERIODS),
        st.sampled_from(FORMS),
        st.sampled_from(FILED),
    ),
    min_size=1,
    max_size=25,
)

SETTINGS = settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _rank(unit):
    if unit in ("USD", "usd"):
        return 1
    if unit is not None and "USD" in unit:
        return 2
    return 3


def _python_dedupe(staged):
    groups = {}
    for r in staged:
        groups.setdefault((r.cik, r.concept, r.period_end_date), []).append(r)

    def key(r):
        rest = (r.ticker, r.unit, r.value, r.accn, r.fy, r.fp, r.form, r.filed)
        nulls_first = tuple((v is not None, v) for v in rest)
        newest = -(r.filed.toordinal()) if r.filed else float("inf")
        return (_rank(r.unit), newest, nulls_first)

    return {k: min(rows, key=key) for k, rows in groups.items()}


@SETTINGS
@given(rows=raw_rows)
def test_dedupe_matches_plain_python_and_ignores_order(spark, rows):
    staged_df = models.stage_company_facts(spark.createDataFrame(rows, RAW_FACTS))
    want = _python_dedupe(staged_df.collect())
    for source in (rows, list(reversed(rows))):
        got = models.dedupe_facts(models.stage_company_facts(spark.createDataFrame(source, RAW_FACTS))).collect()
        assert {(r.cik, r.concept, r.period_end_date): r.asDict() for r in got} == {
            k: {c: getattr(v, c) for c in got[0].asDict()} for k, v in want.items()
        }


states = st.lists(
    st.lists(
        st.tuples(st.sampled_from(["1", "2", "3"]), st.sampled_from(["A", "B"]), st.sampled_from([None, 1, 5, 9, 12])),
        max_size=4,
    ),
    min_size=1,
    max_size=4,
)


@SETTINGS
@given(runs=states)
def test_history_keeps_one_open_version_and_no_overlaps(spark, runs):
    history = spark.createDataFrame([], HISTORY)
    for run in runs:
        state = {}
        for cik, name, day in run:
            filed = dt.date(2023, 1, day) if day else None
            best = state.get(cik)
            if best is None or (filed is not None and (best[1] is None or filed > best[1])):
                state[cik] = (name, filed)
        frame = spark.createDataFrame(
            [(c, n, f) for c, (n, f) in state.items()], "cik string, company_name string, filed date"
        )
        history = spark.createDataFrame(
            maintenance.snapshot_history(history, maintenance.single_step(frame)).collect(), HISTORY
        )
    rows = history.collect()
    for cik in {r.cik for r in rows}:
        versions = sorted((r for r in rows if r.cik == cik), key=lambda r: (r.valid_from is not None, r.valid_from))
        assert sum(1 for r in versions if r.valid_to is None) == 1
        for earlier, later in zip(versions, versions[1:]):
            assert earlier.valid_to is not None and earlier.valid_to == later.valid_from
    assert len({r.scd_id for r in rows}) == len(rows)
