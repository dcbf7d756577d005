"""Envelope decoding: hand-made messages, edge cases and random envelopes.

The messages below are made up for the tests; they imitate quote envelopes, error
bodies and broken text.
"""

from __future__ import annotations

import json
import math
from hypothesis import strategies as st
from quotelake.operators import envelopes

NAN = float("nan")

# (message text or None, expected extraction_timestamp, expected bitcoin, ethereum, solana)
GOLDEN = [
    ('{"ingested_at":1704067200,"metrics":{"bitcoin":{"usd":42000,"usd_24h_vol":1.5e10},'
     '"ethereum":{"usd":2200.104,"usd_24h_vol":8e9},"solana":{"usd":100.125,"usd_24h_vol":2e9}}}',
     1704067200, 42000.0, 2200.104, 100.125),
    ('{"ingested_at":1704067210,"metrics":{"bitcoin":{"usd":42010.5},"ethereum":{"usd":2201.3}}}',
     1704067210, 42010.5, 2201.3, None),
    ('{"ingested_at":1704070799,"metrics":{"status":{"error_code":429}}}', 1704070799, None, None, None),
    ('{"ingested_at":1704070800,"metrics":{"bitcoin":{"usd":"n/a"},"ethereum":{"usd":2210},'
     '"solana":{"usd":1.005}}}', 1704070800, None, 2210.0, 1.005),
    ('{"metrics":{"bitcoin":{"usd":1.0}}}', None, 1.0, None, None),
    ("not json", None, None, None, None),
    ('{"ingested_at":1704078000,"metrics":{}}', 1704078000, None, None, None),
    ('{"ingested_at":1704067300,"metrics":{"bitcoin":{"usd":41999},"dogecoin":{"usd":0.09}}}',
     1704067300, 41999.0, None, None),
    (None, None, None, None, None),
    ("", None, None, None, None),
    ("null", None, None, None, None),
    ("[1, 2]", None, None, None, None),
    ("<html><body>502 Bad Gateway</body></html>", None, None, None, None),
    # Quoted numbers are text, not numbers.
    ('{"ingested_at":"17","metrics":{"bitcoin":{"usd":"12.5"},"ethereum":{"usd":"NaN"}}}',
     None, None, None, None),
    # Bare non-finite numbers count.
    ('{"ingested_at":17,"metrics":{"bitcoin":{"usd":NaN},"ethereum":{"usd":Infinity},'
     '"solana":{"usd":-Infinity}}}', 17, NAN, float("inf"), float("-inf")),
    # Names match exactly.
    ('{"Ingested_at":17,"metrics":{"Bitcoin":{"usd":5},"ethereum":{"USD":4}}}', None, None, None, None),
    # A repeated member: the last occurrence wins, even when it is not a number.
    ('{"ingested_at":17,"metrics":{"bitcoin":{"usd":5,"usd":"x"},"ethereum":{"usd":1},'
     '"ethereum":{"usd":2}}}', 17, None, 2.0, None),
    # Trailing text makes it not one JSON object.
    ('{"ingested_at":17,"metrics":{"bitcoin":{"usd":5}}} trailing', None, None, None, None),
    ('{"ingested_at":17,"metrics":{"bitcoin":{"usd":5}}}{"a":1}', None, None, None, None),
    # Surrounding white space is fine.
    ('\n  {"ingested_at":17,"metrics":{"bitcoin":{"usd":5}}}\n', 17, 5.0, None, None),
    # Cut off inside metrics after a complete time: time kept, prices null.
    ('{"ingested_at": 17, "metrics": {"bitcoin": {"usd": 5}, "ethereum": {"usd": 3', 17, None, None, None),
    ('{"ingested_at": 17, "metrics": {"bitcoin": {"usd": 5}, "ether', 17, None, None, None),
    ('{"ingested_at": 17, "metrics": {"bitcoin": {"usd": 5.', 17, None, None, None),
    ('{"ingested_at": 17, "metrics": {"bitcoin": {"usd": tr', 17, None, None, None),
    # Cut off elsewhere: four nulls.
    ('{"metrics": {"bitcoin": {"usd": 5}}, "ingested_at": 17', None, None, None, None),
    ('{"ingested_at": 17, "metr', None, None, None, None),
    ('{"ingested_at": 17, "metrics": {"bitcoin": {"usd": 5}}', None, None, None, None),
    # Malformed before the end: four nulls.
    ('{"ingested_at": 17, "metrics": {"bitcoin": {"usd": 05}, "ethereum": {"usd": 3', None, None, None, None),
    ("{'ingested_at': 17}", None, None, None, None),
    # Metrics that is not an object.
    ('{"ingested_at":17,"metrics":[1,2]}', 17, None, None, None),
    # Fractional or exponent time is not an integer.
    ('{"ingested_at":17.5,"metrics":{"bitcoin":{"usd":5}}}', None, 5.0, None, None),
    ('{"ingested_at":1.7e3,"metrics":{"bitcoin":{"usd":5}}}', None, 5.0, None, None),
]


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b


def test_golden_messages_decode_in_spark(spark):
    rows = [(i, None if t is None else t.encode()) for i, (t, *_rest) in enumerate(GOLDEN)]
    df = spark.createDataFrame(rows, "i int, value binary")
    flat = envelopes.decode_messages(df).select(
        "i", "d.ingested_at", "d.bitcoin_usd", "d.ethereum_usd", "d.solana_usd"
    )
    got = {r["i"]: tuple(r)[1:] for r in flat.collect()}
    for i, (text, *want) in enumerate(GOLDEN):
        assert all(_same(g, w) for g, w in zip(got[i], want)), (text, got[i], want)


def test_null_value_gives_null_struct(spark):
    df = spark.createDataFrame([(None,)], "value binary")
    assert envelopes.decode_messages(df).first()["d"] is None


_prices = st.one_of(
    st.none(),
    st.floats(allow_nan=False, allow_infinity=False, width=64),
    st.integers(-(10**12), 10**12),
    st.text(max_size=4),
    st.booleans(),
)
_quote = st.fixed_dictionaries({}, optional={"usd": _prices, "usd_24h_vol": _prices})
_envelope = st.fixed_dictionaries(
    {},
    optional={
        "ingested_at": st.one_of(st.integers(-(2**63), 2**63 - 1), st.floats(allow_nan=False), st.text(max_size=3)),
        "metrics": st.dictionaries(
            st.sampled_from(["bitcoin", "ethereum", "solana", "Bitcoin", "status", "x-coin"]), _quote, max_size=5
        ),
    },
)
