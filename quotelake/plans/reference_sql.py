"""Reference SQL (DuckDB dialect) for the reports whose result plain SQL can state.

Each constant computes one report of :mod:`quotelake.plans.reports` over the input
tables registered as views under their own names. The tests run both and compare the
results; the SQL is written independently of the Spark code, from the rules of each
report (cents rounded half away from zero, exact cent means, UTC buckets by epoch
arithmetic).
"""

from __future__ import annotations

_ASSETS = ("bitcoin", "ethereum", "solana")

# Silver: usable epoch seconds (years 1 to 9999), UTC wall clock, prices rounded to cents.
SILVER = """
SELECT make_timestamp(extraction_timestamp * 1000000) AS extracted_at,
       extraction_timestamp AS epoch_s,
       round(bitcoin_price * 100) / 100 AS bitcoin_usd,
       round(ethereum_price * 100) / 100 AS ethereum_usd,
       round(solana_price * 100) / 100 AS solana_usd
FROM bronze_ticks
WHERE extraction_timestamp BETWEEN -62135596800 AND 253402300799
"""


def _cent_mean(col: str) -> str:
    """Exact mean of whole cents, rounded half away from zero; NaN/inf as doubles do."""
    fin = f"CASE WHEN isfinite({col}) THEN round({col} * 100)::HUGEINT END"
    n = f"count(CASE WHEN isfinite({col}) THEN 1 END)"
    return f"""CASE
      WHEN bool_or(isnan({col})) OR (bool_or({col} = 'inf'::DOUBLE) AND bool_or({col} = '-inf'::DOUBLE))
        THEN 'nan'::DOUBLE
      WHEN bool_or({col} = 'inf'::DOUBLE) THEN 'inf'::DOUBLE
      WHEN bool_or({col} = '-inf'::DOUBLE) THEN '-inf'::DOUBLE
      WHEN {n} = 0 THEN NULL
      ELSE sign(sum({fin})) * ((2 * abs(sum({fin})) + {n}) // (2 * {n})) / 100.0
    END"""


def _hour(epoch: str) -> str:
    return f"make_timestamp(({epoch} - (({epoch} % 3600) + 3600) % 3600) * 1000000)"


def _gold_from(source: str) -> str:
    means = ",\n  ".join(f"{_cent_mean(f'{a}_usd')} AS avg_{a}_price" for a in _ASSETS)
    return f"""
SELECT {_hour('epoch_s')} AS trend_hour,
  {means},
  count(*) AS total_heartbeat_ticks_received
FROM ({source}) s
GROUP BY 1
"""


SILVER_CLEAN = f"SELECT extracted_at, bitcoin_usd, ethereum_usd, solana_usd FROM ({SILVER}) s"

HOURLY_GOLD = _gold_from(SILVER)

DAILY_GOLD = f"""
SELECT CAST(make_timestamp((epoch_s - ((epoch_s % 86400) + 86400) % 86400) * 1000000) AS DATE) AS trend_day,
  {", ".join(f"{_cent_mean(f'{a}_usd')} AS avg_{a}_price" for a in _ASSETS)},
  count(*) AS total_heartbeat_ticks_received
FROM ({SILVER}) s GROUP BY 1
"""

SILVER_LONG = " UNION ALL ".join(
    f"SELECT extracted_at, '{a}' AS asset, {a}_usd AS price_usd FROM ({SILVER}) s WHERE {a}_usd IS NOT NULL"
    for a in _ASSETS
)

GOLD_PRICE_SERIES = " UNION ALL ".join(
    f"SELECT '{a}' AS asset, trend_hour, avg_{a}_price AS avg_price FROM ({HOURLY_GOLD}) g" for a in _ASSETS
)

NULL_PRICE_RATES = f"""
SELECT {_hour('epoch_s')} AS trend_hour, count(*) AS ticks,
  count(*) FILTER (WHERE bitcoin_usd IS NULL) AS bitcoin_missing,
  count(*) FILTER (WHERE ethereum_usd IS NULL) AS ethereum_missing,
  count(*) FILTER (WHERE solana_usd IS NULL) AS solana_missing,
  count(*) FILTER (WHERE bitcoin_usd IS NULL AND ethereum_usd IS NULL AND solana_usd IS NULL) AS empty_ticks
FROM ({SILVER}) s GROUP BY 1
"""

_PERIOD_HOURS = """
SELECT h AS trend_hour FROM generate_series(TIMESTAMP '2024-03-01 00:00:00',
  TIMESTAMP '2024-03-28 00:00:00' - INTERVAL 1 HOUR, INTERVAL 1 HOUR) t(h)
"""

MISSING_HOURS = f"""
SELECT trend_hour FROM ({_PERIOD_HOURS}) p
WHERE trend_hour NOT IN (SELECT {_hour('epoch_s')} FROM ({SILVER}) s)
"""

DENSE_SERIES = f"""
SELECT p.trend_hour, g.avg_bitcoin_price, g.avg_ethereum_price, g.avg_solana_price,
  coalesce(g.total_heartbeat_ticks_received, 0) AS total_heartbeat_ticks_received
FROM ({_PERIOD_HOURS}) p LEFT JOIN ({HOURLY_GOLD}) g USING (trend_hour)
"""

HOURLY_OHLC = f"""
SELECT {_hour('epoch_s')} AS trend_hour, asset,
  min_by(price_usd, (extracted_at, price_usd)) AS open,
  max(price_usd) AS high, min(price_usd) AS low,
  max_by(price_usd, (extracted_at, price_usd)) AS close,
  count(*) AS price_ticks
FROM (
  {" UNION ALL ".join(f"SELECT epoch_s, extracted_at, '{a}' AS asset, {a}_usd AS price_usd FROM ({SILVER}) s WHERE isfinite({a}_usd)" for a in _ASSETS)}
) l GROUP BY 1, 2
"""

ROLLING_24H = f"""
WITH s AS ({SILVER}), hours AS (SELECT DISTINCT {_hour('epoch_s')} AS trend_hour FROM s)
SELECT h.trend_hour,
  {", ".join(f"{_cent_mean(f's.{a}_usd')} AS {a}_mean_24h" for a in _ASSETS)},
  count(*) AS ticks_24h
FROM hours h JOIN s ON s.extracted_at >= h.trend_hour - INTERVAL 23 HOUR
                   AND s.extracted_at < h.trend_hour + INTERVAL 1 HOUR
GROUP BY 1
"""

PRICE_SPIKES = f"""
WITH s AS ({SILVER}), g AS ({HOURLY_GOLD})
SELECT extracted_at, asset, price_usd, hour_mean FROM (
  {" UNION ALL ".join(f"SELECT s.extracted_at, '{a}' AS asset, s.{a}_usd AS price_usd, g.avg_{a}_price AS hour_mean FROM s JOIN g ON g.trend_hour = {_hour('s.epoch_s')}" for a in _ASSETS)}
) x WHERE isfinite(price_usd) AND isfinite(hour_mean) AND abs(price_usd - hour_mean) > 0.05 * abs(hour_mean)
"""

GOLD_HOURLY_CHANGE = f"""
WITH g AS ({HOURLY_GOLD}), p AS (
  SELECT *, lag(trend_hour) OVER (ORDER BY trend_hour) AS prev_hour FROM g)
SELECT p.trend_hour, p.prev_hour,
  {", ".join(f"p.avg_{a}_price - q.avg_{a}_price AS {a}_change" for a in _ASSETS)}
FROM p LEFT JOIN g q ON q.trend_hour = p.prev_hour
"""

LATE_REVISION_DIFF = f"""
WITH b AS ({HOURLY_GOLD}),
     a AS ({_gold_from(SILVER.replace("FROM bronze_ticks", "FROM (SELECT * FROM bronze_ticks UNION ALL SELECT * FROM bronze_arrivals) u"))})
SELECT a.trend_hour,
  CASE WHEN b.trend_hour IS NULL THEN 'new' ELSE 'revised' END AS change,
  b.total_heartbeat_ticks_received AS ticks_before, a.total_heartbeat_ticks_received AS ticks_after,
  {", ".join(f"b.avg_{x}_price AS {x}_before, a.avg_{x}_price AS {x}_after" for x in _ASSETS)}
FROM a LEFT JOIN b USING (trend_hour)
WHERE b.trend_hour IS NULL
   OR b.total_heartbeat_ticks_received IS DISTINCT FROM a.total_heartbeat_ticks_received
   {" ".join(f"OR b.avg_{x}_price IS DISTINCT FROM a.avg_{x}_price" for x in _ASSETS)}
"""

MART_HAS_DATA = f"SELECT count(*) > 0 AS has_data FROM ({HOURLY_GOLD}) g"

RESPONSE_STATUS_HOURLY = """
SELECT make_timestamp(epoch_us(polled_at) - ((epoch_us(polled_at) % 3600000000) + 3600000000) % 3600000000) AS poll_hour,
  http_status, count(*) AS responses, count(DISTINCT poller_id) AS pollers
FROM api_responses GROUP BY 1, 2
"""

POLLER_DAILY_HEALTH = """
SELECT poller_id, CAST(make_timestamp(epoch_us(polled_at)) AS DATE) AS poll_day, count(*) AS responses,
  count(*) FILTER (WHERE http_status <> 200) AS failures,
  avg(elapsed_ms) AS mean_elapsed_ms, max(elapsed_ms) AS max_elapsed_ms
FROM api_responses GROUP BY 1, 2
"""

TOPIC_PARTITION_OFFSETS = """
SELECT topic, "partition", count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
  min("timestamp") AS first_seen, max("timestamp") AS last_seen,
  count(*) FILTER (WHERE value IS NULL) AS tombstones, count(*) FILTER (WHERE key IS NULL) AS keyless
FROM feed_messages GROUP BY 1, 2
"""

MESSAGE_SIZE_HOURLY = """
SELECT make_timestamptz(epoch_us("timestamp") - ((epoch_us("timestamp") % 3600000000) + 3600000000) % 3600000000) AS arrival_hour,
  count(*) AS messages, count(*) FILTER (WHERE value IS NULL) AS tombstones,
  coalesce(sum(octet_length(value)), 0) AS total_bytes, max(octet_length(value)) AS max_bytes
FROM feed_messages GROUP BY 1
"""

DUPLICATE_MESSAGES = """
SELECT value, count(*) AS copies, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM feed_messages WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2
"""

SILVER_DECIMAL = "SELECT extracted_at, " + ", ".join(
    f"CASE WHEN isfinite({a}_usd) AND abs({a}_usd) < 1e16 THEN CAST({a}_usd AS DECIMAL(18,2)) END AS {a}_usd"
    for a in _ASSETS
) + f" FROM ({SILVER}) s"


def _pair_correlation(a: str, b: str) -> str:
    both = f"isfinite(avg_{a}_price) AND isfinite(avg_{b}_price)"
    x, y = f"avg_{a}_price", f"avg_{b}_price"
    return f"""
SELECT '{a}' AS asset_a, '{b}' AS asset_b, count(*) FILTER (WHERE {both}) AS hours,
  CASE WHEN count(*) FILTER (WHERE {both}) >= 2
        AND var_pop({x}) FILTER (WHERE {both}) > 0 AND var_pop({y}) FILTER (WHERE {both}) > 0
       THEN corr({x}, {y}) FILTER (WHERE {both}) END AS correlation
FROM ({HOURLY_GOLD}) g"""


ASSET_CORRELATION = " UNION ALL ".join(
    _pair_correlation(a, b) for i, a in enumerate(_ASSETS) for b in _ASSETS[i + 1:]
)


def _trend_fit(a: str) -> str:
    ok = f"isfinite(avg_{a}_price)"
    t = "(epoch(trend_hour) - epoch(TIMESTAMP '2024-03-01 00:00:00')) / 3600.0"
    y = f"avg_{a}_price"
    fit = f"count(*) FILTER (WHERE {ok}) >= 2 AND var_pop({t}) FILTER (WHERE {ok}) > 0"
    return f"""
SELECT '{a}' AS asset, count(*) FILTER (WHERE {ok}) AS hours,
  CASE WHEN {fit} THEN regr_slope({y}, {t}) FILTER (WHERE {ok}) END AS slope_per_hour,
  CASE WHEN {fit} THEN regr_intercept({y}, {t}) FILTER (WHERE {ok}) END AS intercept,
  CASE WHEN {fit} AND var_pop({y}) FILTER (WHERE {ok}) > 0
       THEN power(corr({y}, {t}) FILTER (WHERE {ok}), 2) END AS r2
FROM ({HOURLY_GOLD}) g"""


ASSET_TREND_FIT = " UNION ALL ".join(_trend_fit(a) for a in _ASSETS)

# Bronze rows of one UTC ingest date (2024-03-12), with that date.
BRONZE_ONE_DATE = """
SELECT *, DATE '2024-03-12' AS ingest_date FROM bronze_ticks
WHERE extraction_timestamp >= epoch(TIMESTAMP '2024-03-12 00:00:00')
  AND extraction_timestamp < epoch(TIMESTAMP '2024-03-13 00:00:00')
"""

BY_QUERY = {
    "silver_clean": SILVER_CLEAN,
    "bronze_partitioned_write": BRONZE_ONE_DATE,
    "silver_decimal": SILVER_DECIMAL,
    "asset_correlation": ASSET_CORRELATION,
    "asset_trend_fit": ASSET_TREND_FIT,
    "silver_long_ticks": SILVER_LONG,
    "gold_hourly_trends": HOURLY_GOLD,
    "daily_market_trends": DAILY_GOLD,
    "gold_history_newest_first": HOURLY_GOLD,
    "gold_history_oldest_first": HOURLY_GOLD,
    "asset_price_series": GOLD_PRICE_SERIES,
    "hourly_null_price_rates": NULL_PRICE_RATES,
    "missing_hours": MISSING_HOURS,
    "dense_hourly_series": DENSE_SERIES,
    "hourly_ohlc": HOURLY_OHLC,
    "gold_rolling_24h": ROLLING_24H,
    "price_spike_ticks": PRICE_SPIKES,
    "gold_hourly_change": GOLD_HOURLY_CHANGE,
    "late_revision_diff": LATE_REVISION_DIFF,
    "mart_has_data": MART_HAS_DATA,
    "response_status_hourly": RESPONSE_STATUS_HOURLY,
    "poller_daily_health": POLLER_DAILY_HEALTH,
    "topic_partition_offsets": TOPIC_PARTITION_OFFSETS,
    "message_size_hourly": MESSAGE_SIZE_HOURLY,
    "duplicate_messages": DUPLICATE_MESSAGES,
}
"""Report name -> reference SQL computing the same rows."""
