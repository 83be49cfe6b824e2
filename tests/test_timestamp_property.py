"""The timestamp parser against a plain-Python statement of the same rules, on
generated texts (valid and invalid date-times, made up for the test)."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidepool.functions.time import parse_iso_timestamp

RULE = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\Z", re.ASCII)
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def expected_micros(text):
    m = RULE.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        value = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s),
                            int((frac or ".0")[1:].ljust(6, "0")), tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        hours, minutes = int(zone[1:3]), int(zone[4:6])
        if hours > 18 or minutes > 59:
            return None
        value -= sign * dt.timedelta(hours=hours, minutes=minutes)
    return (value - EPOCH) // dt.timedelta(microseconds=1)


digits = lambda n, lo, hi: st.integers(lo, hi).map(lambda v: str(v).zfill(n))
texts = st.builds(
    lambda y, mo, d, sep, h, mi, s, frac, zone: f"{y}-{mo}-{d}{sep}{h}:{mi}:{s}{frac}{zone}",
    digits(4, 1900, 2100), digits(2, 0, 13), digits(2, 0, 32), st.sampled_from(["T", " ", "t", "  "]),
    digits(2, 0, 24), digits(2, 0, 60), digits(2, 0, 60),
    st.one_of(st.just(""), st.integers(1, 7).flatmap(lambda n: digits(n, 0, 10**n - 1).map(lambda x: "." + x))),
    st.sampled_from(["", "Z", "+02:00", "-05:00", "+14:00", "+2:00", "z", "Z\n", "\n", " "]))


@settings(max_examples=150, deadline=None)
@given(st.lists(st.one_of(texts, st.text(max_size=30)), min_size=1, max_size=40))
def test_parser_matches_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r.m for r in df.select(F.unix_micros(parse_iso_timestamp(F.col("t"))).alias("m")).collect()]
    assert got == [expected_micros(v) for v in values]
