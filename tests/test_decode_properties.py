"""Daily decoding against a brute-force Python decoder, on generated bodies.

The payloads are generated for the test.
"""

import datetime as dt
import json
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from frames import responses_frame
from tickvault.sources.responses import decode_daily_bars

FIELDS = ("open", "high", "low", "close", "volume", "vwap")
NUMBER = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
TS = dt.datetime(2026, 3, 7, 21, 0)

values = st.one_of(
    st.just("<absent>"), st.none(), st.just(False), st.just(True), st.just(""), st.just("abc"),
    st.just("1,234.50"), st.just("n/a"),
    st.integers(min_value=0, max_value=10**9),
    st.floats(min_value=0, max_value=1e9, allow_nan=False, allow_infinity=False),
    st.floats(min_value=0, max_value=1e6, allow_nan=False).map(lambda f: f"{f:.3f}"),
    st.floats(min_value=1, max_value=1e7, allow_nan=False).map(lambda f: f"{f:.2e}"),
)


def expected_bar(status, fields):
    """The decoding rules, one response at a time in plain Python."""
    if status is None or status >= 400:
        return None
    out = {}
    for name, v in fields.items():
        if v == "<absent>" or v is None or v is False or v == "":
            number = 0.0
        elif v is True:
            return None
        elif isinstance(v, (int, float)):
            number = float(v)
        elif isinstance(v, str) and NUMBER.match(v):
            number = float(v)
        else:
            return None
        out[name] = int(number) if name == "volume" else number
    return out


def body_of(fields):
    return json.dumps({k: v for k, v in fields.items() if v != "<absent>"})


responses = st.lists(
    st.tuples(st.sampled_from([200, 200, 200, 204, 404, 500, None]),
              st.fixed_dictionaries({f: values for f in FIELDS})),
    min_size=1, max_size=25)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(responses)
def test_daily_decoding_matches_the_rules(spark, cases):
    rows = [(i, 1, "AAA", "2026-03-06", status, body_of(fields), TS) for i, (status, fields) in enumerate(cases)]
    got = {r["response_id"]: r for r in decode_daily_bars(responses_frame(spark, rows)).collect()}
    for i, (status, fields) in enumerate(cases):
        want = expected_bar(status, fields)
        if want is None:
            assert i not in got, (i, status, fields)
            continue
        assert i in got, (i, status, fields)
        for name, value in want.items():
            assert math.isclose(got[i][name], value, rel_tol=1e-12, abs_tol=0), (name, got[i][name], value)
