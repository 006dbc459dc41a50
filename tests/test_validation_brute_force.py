"""Spark's line validation against a plain-Python statement of the same rules on generated lines.

The lines are made up for this test: a seeded mix of valid values and near misses.
"""

import datetime as dt
import random
import re

from annuitas.operators import validation as V
from annuitas.schema import FEED_SCHEMA, POLICY_COLUMNS, TEXT_LIMITS

PIECES = {
    "int": ["62", "-5", "007", "2147483647", "2147483648", "-2147483649", "+5", " 5", "5 ", "62.5", "sixty",
            "６２", "1,000", "", "0", "-0", "99999999999"],
    "date": ["2020-02-29", "2019-02-29", "2020-02-30", "2019-13-01", "2020-2-01", "2020/05/01", "20200501",
             "", " 2020-01-01", "2020-01-01 ", "1999-12-31", "2024-06-15", "2100-02-29", "1600-02-29"],
    "value": ["50000", "50000.5", "50000.55", "50000.555", "-1", "1234567890123", "12345678901234", "$98000",
              "1,250,000", "1e5", "NaN", ".5", "5.", "", "0", "98000.00"],
    "fee": ["0", "0.0125", "0.012536438327504437", "1.25", "12.5", "-0.001", "0,0125", "n/a", "", "9.99994",
            "9.99995", "-9.99999", "9", "0.", ".1", "1e-3"],
    "bool": ["True", "False", "true", "FALSE", "tRuE", "yes", "", "1", " True", "True "],
    "text": ["M", "F", "Male", " F", "GMWB", "GMWB ", "None", "", "deferred", "Deferred", "x" * 20,
             "y" * 21, "P00001", "z" * 51, "ü"],
}
KIND = {"age": "int", "deferral_years": "int", "start_date": "date", "initial_value": "value",
        "has_death_benefit": "bool", "has_beneficiary": "bool"}
for fee in ("me_fees", "admin_fees", "rider_fees", "death_benefit_fees", "total_fees"):
    KIND[fee] = "fee"


def _valid(kind, s):
    if kind == "int":
        return bool(re.fullmatch(r"-?[0-9]+", s)) and -2 ** 31 <= int(s) < 2 ** 31
    if kind == "date":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
            return False
        try:
            dt.date(int(s[:4]), int(s[5:7]), int(s[8:]))
            return True
        except ValueError:
            return False
    if kind == "value":
        return bool(re.fullmatch(r"-?[0-9]{1,13}(\.[0-9]{1,2})?", s))
    if kind == "fee":
        return bool(re.fullmatch(r"-?[0-9](\.[0-9]+)?", s)) and not re.match(r"-?9\.9999[5-9]", s)
    if kind == "bool":
        return s.lower() in ("true", "false")
    return True


def expected_failures(fields, extra):
    if any(v is None for v in fields) or extra is not None:
        return [(None, None, "field_count")]
    out = []
    for name, s in zip(POLICY_COLUMNS, fields):
        reason = None
        if s == "":
            reason = "missing_value"
        elif name in TEXT_LIMITS and len(s) > TEXT_LIMITS[name]:
            reason = "too_long"
        elif name in KIND and not _valid(KIND[name], s):
            reason = "invalid_value"
        if reason:
            out.append((name, s, reason))
    return out


def _lines(n=3000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # The first two pieces of every kind are valid; most fields take one of them.
        fields = []
        for c in POLICY_COLUMNS:
            pool = PIECES[KIND.get(c, "text")]
            fields.append(rng.choice(pool[:2]) if rng.random() < 0.85 else rng.choice(pool))
        extra = None
        roll = rng.random()
        if roll < 0.03:
            fields[rng.randrange(16)] = None
        elif roll < 0.05:
            extra = "surplus,text"
        rows.append((i, "annuity_policies_20240102_0001.csv", i + 2, dt.datetime(2024, 1, 3), *fields, extra))
    return rows


def test_validation_matches_plain_python_rules(spark):
    rows = _lines()
    checked = V.check_lines(spark.createDataFrame(rows, FEED_SCHEMA)).select("record_id", V.FAILURES).collect()
    got = {r.record_id: [(f.column_name, f.raw_value, f.reason) for f in r[V.FAILURES]] for r in checked}
    mismatches = []
    for row in rows:
        want = expected_failures(list(row[4:20]), row[20])
        if got[row[0]] != want:
            mismatches.append((row[4:21], got[row[0]], want))
    assert not mismatches, mismatches[:3]
    assert sum(1 for v in got.values() if not v) > 0, "some generated lines should be accepted"
