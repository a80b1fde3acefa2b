"""Reference SQL (DuckDB) for jobs whose results are fully determined by their input.

Each constant computes one job's result over the input tables registered as
views under their own names. They restate the rules independently of the
Spark code: JSON fields are read with DuckDB's JSON functions, numeric text
is recognised by pattern before casting, and VWAP is rounded half up from
exact integer sums in units of 1e-8. Jobs with output-time columns (emit
time and latencies) have none here; tests compare their other columns.
"""

from __future__ import annotations

_NUM = r"'^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$'"
_INT = r"'^\s*[+-]?[0-9]+\s*$'"


def _long(x: str) -> str:
    return (f"COALESCE(CASE WHEN regexp_matches({x}, {_INT}) THEN TRY_CAST(trim({x}) AS BIGINT) END, "
            f"CASE WHEN regexp_matches({x}, {_NUM}) THEN TRY_CAST(trunc(TRY_CAST(trim({x}) AS DECIMAL(38,6))) AS BIGINT) END, "
            f"CASE WHEN {x} = 'true' THEN 1 END, 0)")


def _dec(x: str) -> str:
    return f"CASE WHEN regexp_matches({x}, {_NUM}) THEN TRY_CAST(trim({x}) AS DECIMAL(18,8)) END"


def _bool(x: str) -> str:
    return (f"COALESCE({x} = 'true' OR (CASE WHEN regexp_matches({x}, {_INT}) "
            f"THEN TRY_CAST(trim({x}) AS BIGINT) END) <> 0, false)")


# Decoded trade frames with the reason a record is rejected (NULL when good).
DECODED_FRAMES = f"""
frames_text AS (
  SELECT "partition", "offset", "timestamp", value,
         CASE WHEN value IS NOT NULL THEN decode(value) END AS txt
  FROM trade_frames
),
frames_obj AS (
  SELECT *, COALESCE(CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' END, false) AS is_obj FROM frames_text
),
frames_kv AS (
  SELECT f."partition", f."offset", j.key, j.value ->> '$' AS v
  FROM frames_obj f, json_each(CASE WHEN f.is_obj THEN f.txt END) j
),
frames_pivot AS (
  SELECT "partition", "offset",
         any_value(v) FILTER (WHERE key = 'e') AS f_event_type,
         any_value(v) FILTER (WHERE key = 'E') AS f_event_time,
         any_value(v) FILTER (WHERE key = 's') AS f_symbol,
         any_value(v) FILTER (WHERE key = 't') AS f_trade_id,
         any_value(v) FILTER (WHERE key = 'p') AS f_price,
         any_value(v) FILTER (WHERE key = 'q') AS f_qty,
         any_value(v) FILTER (WHERE key = 'T') AS f_trade_time,
         any_value(v) FILTER (WHERE key = 'm') AS f_maker,
         any_value(v) FILTER (WHERE key = 'M') AS f_ignore
  FROM frames_kv GROUP BY "partition", "offset"
),
frames_fields AS (
  SELECT o.*, p.f_event_type, p.f_event_time, p.f_symbol, p.f_trade_id, p.f_price, p.f_qty, p.f_trade_time, p.f_maker, p.f_ignore
  FROM frames_obj o LEFT JOIN frames_pivot p ON o."partition" = p."partition" AND o."offset" = p."offset"
),
decoded AS (
  SELECT *,
    CASE WHEN value IS NULL THEN 'null_value'
         WHEN NOT is_obj THEN 'json'
         WHEN (f_price IS NOT NULL AND {_dec('f_price')} IS NULL)
           OR (f_qty IS NOT NULL AND {_dec('f_qty')} IS NULL) THEN 'decimal'
         WHEN f_symbol IS NULL THEN 'no_symbol' END AS reason
  FROM frames_fields
)"""

PARSED_TRADES_CTE = DECODED_FRAMES + f""",
trades AS (
  SELECT "partition", "offset", f_event_type AS event_type, {_long('f_event_time')} AS event_time_ms,
         f_symbol AS symbol, {_long('f_trade_id')} AS trade_id, {_dec('f_price')} AS price,
         {_dec('f_qty')} AS quantity, {_long('f_trade_time')} AS trade_time_ms,
         {_bool('f_maker')} AS is_buyer_maker, {_bool('f_ignore')} AS ignore_flag,
         CASE WHEN {_long('f_trade_time')} > 0 THEN {_long('f_trade_time')} ELSE {_long('f_event_time')} END AS ts_ms,
         epoch_ms("timestamp") AS ingest_ms
  FROM decoded WHERE reason IS NULL
)"""

PARSED_TRADES = "WITH " + PARSED_TRADES_CTE + "\nSELECT * FROM trades"

BAD_TRADE_FRAMES = "WITH " + DECODED_FRAMES + """
SELECT "partition", "offset", "timestamp", reason, txt AS value_text FROM decoded WHERE reason IS NOT NULL"""

# Priced trades in integer units of 1e-8 (price, quantity) for exact sums.
_UNITS_CTE = """,
units AS (
  SELECT *, floor(ts_ms / 1000)::BIGINT AS sec,
         CASE WHEN price IS NOT NULL AND quantity IS NOT NULL THEN CAST(CAST(price AS DECIMAL(38,8)) * 100000000 AS BIGINT) END AS pu,
         CASE WHEN price IS NOT NULL AND quantity IS NOT NULL THEN CAST(CAST(quantity AS DECIMAL(38,8)) * 100000000 AS BIGINT) END AS qu
  FROM trades
)"""


def _vwap_from_units(n: str, q: str, scale: int = 8) -> str:
    """Half-up rounding of (n * 1e-16) / (q * 1e-8) to ``scale`` places, as DECIMAL(38, scale)."""
    d = f"(abs({q})::HUGEINT * {10 ** (8 - scale)})"
    mag = f"((2 * abs({n})::HUGEINT + {d}) // (2 * {d}))"
    sign = f"(CASE WHEN ({n} < 0) <> ({q} < 0) THEN -1 ELSE 1 END)"
    unit = "0." + "0" * (scale - 1) + "1" if scale else "1"
    return (f"CASE WHEN {q} = 0 THEN NULL ELSE CAST({mag} * {sign} AS DECIMAL(30,0)) "
            f"* CAST({unit} AS DECIMAL({max(scale, 1)},{scale})) END")


def _windowed(size_s: int, slide_s: int) -> str:
    return f""",
windowed AS (
  SELECT u.*, st AS start_s
  FROM units u, LATERAL (SELECT unnest(range(
      (u.sec - (u.sec % {slide_s} + {slide_s}) % {slide_s}) - {size_s - slide_s},
      (u.sec - (u.sec % {slide_s} + {slide_s}) % {slide_s}) + 1, {slide_s})) AS st) w
),
win AS (
  SELECT symbol, start_s, count(*) AS trade_count, COALESCE(sum(pu::HUGEINT * qu::HUGEINT), 0) AS nu,
         COALESCE(sum(qu::HUGEINT), 0) AS qsum, count(DISTINCT sec) AS sec_filled,
         min(ts_ms) AS event_min_ms, max(ts_ms) AS event_max_ms,
         min(ingest_ms) AS ingest_min_ms, max(ingest_ms) AS ingest_max_ms
  FROM windowed GROUP BY symbol, start_s
)"""


def _window_rows(size_s: int, slide_s: int, scale: int = 8) -> str:
    return "WITH " + PARSED_TRADES_CTE + _UNITS_CTE + _windowed(size_s, slide_s) + f""",
rows AS (
  SELECT symbol, start_s * 1000 AS window_start_ms, (start_s + {size_s}) * 1000 AS window_end_ms, trade_count,
         CAST(qsum AS DECIMAL(38,0)) * CAST(0.00000001 AS DECIMAL(8,8)) AS qty_sum,
         {_vwap_from_units('nu', 'qsum', scale)} AS vwap, sec_filled, event_min_ms, event_max_ms,
         ingest_min_ms, ingest_max_ms
  FROM win WHERE qsum >= 0
)"""


# Sliding 10 s / 1 s VWAP rows without the output-time columns.
SLIDING_VWAP_CLOCK_FREE = _window_rows(10, 1) + """
SELECT symbol, 10 AS ma, window_start_ms, window_end_ms, trade_count, qty_sum, vwap, sec_filled,
       event_min_ms, event_max_ms FROM rows"""

VWAP_SCALED = _window_rows(10, 1, scale=2) + """
SELECT symbol, window_start_ms, window_end_ms, trade_count, qty_sum, vwap FROM rows"""

MERGED_PARTIALS = _window_rows(10, 1) + """
SELECT symbol, window_start_ms, window_end_ms, trade_count, qty_sum, vwap, sec_filled,
       event_min_ms, event_max_ms, ingest_min_ms, ingest_max_ms FROM rows"""

TUMBLING_VWAP = _window_rows(60, 60) + """
SELECT symbol, 60 AS ma, window_start_ms, window_end_ms, trade_count, qty_sum, vwap, sec_filled,
       event_min_ms, event_max_ms FROM rows"""

MULTI_HORIZON_VWAP = "\nUNION ALL\n".join(
    f"SELECT * FROM ({_window_rows(size, slide)} SELECT {size} AS horizon_s, symbol, window_start_ms, "
    f"window_end_ms, trade_count, qty_sum, vwap, sec_filled FROM rows)"
    for size, slide in [(10, 1), (60, 10), (300, 60)])

SYMBOL_ACTIVITY = "WITH " + PARSED_TRADES_CTE + """
SELECT symbol, count(*) AS trades,
       count(*) FILTER (WHERE price IS NOT NULL AND quantity IS NOT NULL) AS priced,
       COALESCE(sum(quantity) FILTER (WHERE price IS NOT NULL AND quantity IS NOT NULL), 0)::DECIMAL(28,8) AS qty_sum,
       COALESCE(sum(CAST(price AS DECIMAL(38,8)) * CAST(quantity AS DECIMAL(18,8)))
                FILTER (WHERE price IS NOT NULL AND quantity IS NOT NULL), 0)::DECIMAL(38,16)
         AS notional,
       min(price) AS min_price, max(price) AS max_price,
       avg(CASE WHEN is_buyer_maker THEN 1.0 ELSE 0.0 END)::DOUBLE AS buyer_maker_share,
       min(ts_ms) AS first_ms, max(ts_ms) AS last_ms
FROM trades GROUP BY symbol"""

TOP_SYMBOLS_BY_NOTIONAL = "WITH " + PARSED_TRADES_CTE + """,
per AS (
  SELECT make_timestamp((ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000) * 1000) AS hour, symbol,
         sum(CAST(price AS DECIMAL(20,8)) * CAST(quantity AS DECIMAL(18,8)))::DECIMAL(38,16) AS notional
  FROM trades WHERE price IS NOT NULL AND quantity IS NOT NULL GROUP BY ALL
)
SELECT hour, rank, symbol, notional FROM (
  SELECT *, row_number() OVER (PARTITION BY hour ORDER BY notional DESC, symbol ASC)::INTEGER AS rank FROM per
) WHERE rank <= 5"""

TRADE_GAPS = "WITH " + PARSED_TRADES_CTE + """,
pts AS (SELECT DISTINCT symbol, ts_ms FROM trades),
nxt AS (SELECT symbol, ts_ms AS a, lead(ts_ms) OVER (PARTITION BY symbol ORDER BY ts_ms) AS b FROM pts)
SELECT symbol, a AS gap_start_ms, b AS gap_end_ms, b - a AS length_ms FROM nxt WHERE b - a > 10000"""

BUY_SELL_IMBALANCE = "WITH " + PARSED_TRADES_CTE + """,
agg AS (
  SELECT symbol, ts_ms - ((ts_ms % 60000) + 60000) % 60000 AS minute_ms,
         COALESCE(sum(quantity) FILTER (WHERE NOT is_buyer_maker), 0)::DECIMAL(28,8) AS buy_qty,
         COALESCE(sum(quantity) FILTER (WHERE is_buyer_maker), 0)::DECIMAL(28,8) AS sell_qty
  FROM trades WHERE price IS NOT NULL AND quantity IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN buy_qty + sell_qty <> 0
               THEN (buy_qty - sell_qty)::DOUBLE / (buy_qty + sell_qty)::DOUBLE END AS imbalance FROM agg"""

INGEST_LAG_REPORT = "WITH " + PARSED_TRADES_CTE + """
SELECT symbol, ts_ms - ((ts_ms % 60000) + 60000) % 60000 AS minute_ms, count(*) AS trades,
       min(ingest_ms - ts_ms) AS min_lag, max(ingest_ms - ts_ms) AS max_lag,
       avg(ingest_ms - ts_ms)::DOUBLE AS mean_lag,
       count(*) FILTER (WHERE ingest_ms - ts_ms > 2000) AS over_2s,
       count(*) FILTER (WHERE ingest_ms - ts_ms > 3000) AS over_3s
FROM trades GROUP BY ALL"""

OFFSET_GAPS = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM trade_frames),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nx FROM o)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS records,
       max("offset") - min("offset") + 1 - count(*) AS missing,
       count(*) FILTER (WHERE nx - "offset" > 1) AS gaps
FROM n GROUP BY topic, "partition" """

ARRIVAL_PHASES = "WITH " + PARSED_TRADES_CTE + """,
m AS (
  SELECT *, max(ts_ms) OVER (ORDER BY ingest_ms, "partition", "offset"
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx FROM trades
),
pairs AS (
  SELECT m.*, (floor(ts_ms / 1000)::BIGINT - k + 10) * 1000 AS e FROM m, range(0, 10) r(k)
)
SELECT "partition", "offset", symbol, ts_ms, mx - ts_ms AS lag_ms,
       count(*) FILTER (WHERE mx IS NULL OR mx < e + 2000)::INTEGER AS on_time,
       count(*) FILTER (WHERE mx >= e + 2000 AND mx < e + 3000)::INTEGER AS late,
       count(*) FILTER (WHERE mx >= e + 3000)::INTEGER AS dropped
FROM pairs GROUP BY "partition", "offset", symbol, ts_ms, mx"""

DAILY_VWAP = "WITH " + PARSED_TRADES_CTE + _UNITS_CTE + """,
d AS (
  SELECT symbol, CAST(timezone('Europe/Copenhagen', make_timestamptz(ts_ms * 1000)) AS DATE) AS day,
         count(*) AS trade_count, count(pu) AS priced_trades,
         COALESCE(sum(qu::HUGEINT), 0) AS qsum, COALESCE(sum(pu::HUGEINT * qu::HUGEINT), 0) AS nu,
         min(ts_ms) AS first_ms, max(ts_ms) AS last_ms
  FROM units GROUP BY ALL
)
SELECT symbol, day, trade_count, priced_trades,
       CAST(qsum AS DECIMAL(38,0)) * CAST(0.00000001 AS DECIMAL(8,8)) AS qty_sum,
       CAST(nu AS DECIMAL(38,0)) * CAST(0.0000000000000001 AS DECIMAL(16,16)) AS notional,
       """ + _vwap_from_units("nu", "qsum") + """ AS vwap, first_ms, last_ms FROM d"""

HISTORY_LATEST = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, window_start
    ORDER BY rawDataCount DESC, emitTime DESC, secFilled DESC, qtySum DESC, vwap DESC) AS rn
  FROM vwap_history) WHERE rn = 1"""

HISTORY_COMPACT = "SELECT DISTINCT * FROM vwap_history"

VWAP_GAPS = """
WITH e AS (SELECT DISTINCT symbol, window_end FROM vwap_history),
n AS (SELECT symbol, window_end AS a, lead(window_end) OVER (PARTITION BY symbol ORDER BY window_end) AS b FROM e)
SELECT symbol, a + INTERVAL 1 SECOND AS gap_start, b - INTERVAL 1 SECOND AS gap_end,
       (epoch_ms(b) - epoch_ms(a)) // 1000 - 1 AS missing
FROM n WHERE epoch_ms(b) - epoch_ms(a) > 1000"""

COVERAGE_REPORT = "WITH latest AS (" + HISTORY_LATEST + """)
SELECT symbol, date_trunc('hour', window_end) AS hour, count(*) AS windows,
       count(*) FILTER (WHERE secFilled = 10) AS full_windows, avg(secFilled)::DOUBLE AS mean_sec_filled,
       count(*) FILTER (WHERE qtySum = 0) AS zero_volume, count(*) FILTER (WHERE rawDataCount < 3) AS thin
FROM latest GROUP BY ALL"""

LATENCY_REPORT = """
WITH s AS (
  SELECT symbol, date_trunc('hour', emitTime) AS hour,
    CASE WHEN eventToEmitLatencyMs >= 2147483648 THEN eventToEmitLatencyMs - 4294967296 ELSE eventToEmitLatencyMs END AS ev,
    CASE WHEN firstIngestToEmitLatencyMs >= 2147483648 THEN firstIngestToEmitLatencyMs - 4294967296
         ELSE firstIngestToEmitLatencyMs END AS fi,
    CASE WHEN lastIngestToEmitLatencyMs >= 2147483648 THEN lastIngestToEmitLatencyMs - 4294967296
         ELSE lastIngestToEmitLatencyMs END AS li
  FROM vwap_history
)
SELECT symbol, hour, count(*) AS rows, min(ev) AS min_event, max(ev) AS max_event, avg(ev)::DOUBLE AS mean_event,
       avg(fi) FILTER (WHERE fi <> -1)::DOUBLE AS mean_first_ingest,
       avg(li) FILTER (WHERE li <> -1)::DOUBLE AS mean_last_ingest,
       count(*) FILTER (WHERE ev < 0) AS negative
FROM s GROUP BY ALL"""

HISTORY_DAILY_SUMMARY = "WITH latest AS (" + HISTORY_LATEST + """)
SELECT symbol, window_date, count(*) AS windows, min(window_end) AS first_end, max(window_end) AS last_end,
       min(vwap) FILTER (WHERE qtySum > 0) AS min_vwap, max(vwap) FILTER (WHERE qtySum > 0) AS max_vwap,
       (sum(CAST(vwap AS DECIMAL(38,6)) * CAST(qtySum AS DECIMAL(18,8))) FILTER (WHERE qtySum > 0))::DOUBLE / (sum(qtySum) FILTER (WHERE qtySum > 0))::DOUBLE
         AS weighted_vwap,
       avg(CASE WHEN secFilled = 10 THEN 1.0 ELSE 0.0 END)::DOUBLE AS full_share
FROM latest GROUP BY ALL"""

VWAP_SERIES_MINUTE = "WITH latest AS (" + HISTORY_LATEST + """)
SELECT symbol, date_trunc('minute', window_end) AS minute, count(*) AS windows,
       arg_max(vwap, window_end) AS last_vwap,
       min(vwap) FILTER (WHERE qtySum > 0) AS min_vwap, max(vwap) FILTER (WHERE qtySum > 0) AS max_vwap,
       max(rawDataCount) AS max_count
FROM latest GROUP BY ALL"""

RELAY_RECONNECT_REPEATS = """
WITH t AS (
  SELECT frame_seq, connection, frame FROM relay_frames
  WHERE EXISTS (SELECT 1 FROM json_each(CASE WHEN json_valid(frame) AND json_type(CASE WHEN json_valid(frame)
                 THEN frame END) = 'OBJECT' THEN frame END) j WHERE j.key = 'e' AND j.value ->> '$' = 'trade')
),
f AS (SELECT frame, arg_min(frame_seq, frame_seq) AS first_seq, arg_min(connection, frame_seq) AS first_connection
      FROM t GROUP BY frame)
SELECT t.frame_seq, t.connection, f.first_seq, f.first_connection FROM t JOIN f USING (frame)
WHERE t.frame_seq > f.first_seq"""

OUT_OF_ORDER_REPORT = "WITH " + PARSED_TRADES_CTE + """,
m AS (SELECT "partition", ts_ms, max(ts_ms) OVER (PARTITION BY "partition" ORDER BY "offset"
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - ts_ms AS depth
      FROM trades)
SELECT "partition", count(*) AS trades, count(*) FILTER (WHERE depth > 0) AS out_of_order,
       COALESCE(max(depth) FILTER (WHERE depth > 0), 0) AS max_depth_ms,
       count(*) FILTER (WHERE depth > 3000) AS beyond_3s
FROM m GROUP BY "partition" """

TRADE_BURSTS = "WITH " + PARSED_TRADES_CTE + _UNITS_CTE + """,
o AS (SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY symbol ORDER BY ts_ms, "partition", "offset") < 5000
                     THEN 0 ELSE 1 END AS nb
      FROM units),
b AS (SELECT *, sum(nb) OVER (PARTITION BY symbol ORDER BY ts_ms, "partition", "offset") AS burst FROM o),
g AS (SELECT symbol, burst, min(ts_ms) AS start_ms, max(ts_ms) + 5000 AS end_ms, count(*) AS trades,
             COALESCE(sum(qu::HUGEINT), 0) AS qsum, COALESCE(sum(pu::HUGEINT * qu::HUGEINT), 0) AS nu FROM b GROUP BY ALL)
SELECT symbol, start_ms, end_ms, trades, CAST(qsum AS DECIMAL(38,0)) * CAST(0.00000001 AS DECIMAL(8,8)) AS qty_sum,
       """ + _vwap_from_units("nu", "qsum") + """ AS vwap FROM g"""


def queries() -> dict[str, str]:
    """Reference SQL per job name."""
    return {
        "parse_trades": PARSED_TRADES,
        "bad_trade_frames": BAD_TRADE_FRAMES,
        "vwap_scaled": VWAP_SCALED,
        "merge_partials": MERGED_PARTIALS,
        "tumbling_vwap": TUMBLING_VWAP,
        "multi_horizon_vwap": MULTI_HORIZON_VWAP,
        "daily_vwap": DAILY_VWAP,
        "symbol_activity": SYMBOL_ACTIVITY,
        "top_symbols_by_notional": TOP_SYMBOLS_BY_NOTIONAL,
        "trade_gaps": TRADE_GAPS,
        "buy_sell_imbalance": BUY_SELL_IMBALANCE,
        "ingest_lag_report": INGEST_LAG_REPORT,
        "offset_gaps": OFFSET_GAPS,
        "arrival_phases": ARRIVAL_PHASES,
        "vwap_series_latest": HISTORY_LATEST,
        "history_compact": HISTORY_COMPACT,
        "vwap_gaps": VWAP_GAPS,
        "coverage_report": COVERAGE_REPORT,
        "latency_report": LATENCY_REPORT,
        "history_daily_summary": HISTORY_DAILY_SUMMARY,
        "vwap_series_minute": VWAP_SERIES_MINUTE,
        "relay_reconnect_repeats": RELAY_RECONNECT_REPEATS,
        "out_of_order_report": OUT_OF_ORDER_REPORT,
        "trade_bursts": TRADE_BURSTS,
        "revision_report": REVISION_REPORT,
        "anchored_vwap": ANCHORED_VWAP,
        "vwap_changes": VWAP_CHANGES,
        "price_outliers": PRICE_OUTLIERS,
        "heavy_hitter_symbols": HEAVY_HITTER_SYMBOLS,
        "dropped_trades": DROPPED_TRADES,
        "trade_dedup": TRADE_DEDUP,
        "window_partials": WINDOW_PARTIALS,
        "candles": CANDLES,
        "missed_trades": MISSED_TRADES,
        "vwap_crossovers": VWAP_CROSSOVERS,
        "return_correlation_vs_reference": REFERENCE_CORRELATION,
        "lateness_what_if": LATENESS_WHAT_IF,
        "trade_archive": TRADE_ARCHIVE,
        "frame_format_report": FRAME_FORMATS,
        "index_levels": INDEX_LEVELS,
    }


REVISION_REPORT = "WITH latest AS (" + HISTORY_LATEST + """),
firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, window_start ORDER BY rawDataCount ASC, emitTime ASC, vwap ASC)
      AS rn FROM vwap_history) WHERE rn = 1
),
counts AS (
  SELECT symbol, window_start, count(*) AS rows, min(rawDataCount) AS first_count, max(rawDataCount) AS last_count
  FROM vwap_history GROUP BY ALL HAVING count(*) > 1
),
dist AS (SELECT symbol, window_start, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM vwap_history) GROUP BY ALL)
SELECT c.symbol, c.window_start, c.rows, d.distinct_rows, c.first_count, c.last_count,
       CAST(l.vwap - f.vwap AS DECIMAL(19,6)) AS vwap_change
FROM counts c JOIN dist d USING (symbol, window_start) JOIN latest l USING (symbol, window_start)
JOIN firsts f USING (symbol, window_start)"""


ANCHORED_VWAP = "WITH " + PARSED_TRADES_CTE + _UNITS_CTE + """,
secs AS (
  SELECT symbol, sec, CAST(timezone('Europe/Copenhagen', make_timestamptz(ts_ms * 1000)) AS DATE) AS day,
         sum(qu::HUGEINT) AS q, sum(pu::HUGEINT * qu::HUGEINT) AS n
  FROM units WHERE pu IS NOT NULL GROUP BY ALL
),
cum AS (
  SELECT symbol, sec, day,
         sum(q) OVER (PARTITION BY symbol, day ORDER BY sec) AS cq,
         sum(n) OVER (PARTITION BY symbol, day ORDER BY sec) AS cn
  FROM secs
)
SELECT symbol, sec, day, CAST(cq AS DECIMAL(38,0)) * CAST(0.00000001 AS DECIMAL(8,8)) AS cum_qty,
       CAST(cn AS DECIMAL(38,0)) * CAST(0.0000000000000001 AS DECIMAL(16,16)) AS cum_notional,
       """ + _vwap_from_units("cn", "cq") + """ AS anchored_vwap
FROM cum"""

VWAP_CHANGES = _window_rows(10, 1) + """,
v AS (SELECT symbol, window_end_ms, vwap FROM rows WHERE vwap IS NOT NULL),
l AS (SELECT symbol, window_end_ms, vwap, lag(window_end_ms) OVER w AS prev_end_ms, lag(vwap) OVER w AS pv
      FROM v WINDOW w AS (PARTITION BY symbol ORDER BY window_end_ms))
SELECT symbol, window_end_ms, prev_end_ms, CAST(vwap - pv AS DECIMAL(38,8)) AS change,
       CASE WHEN pv <> 0 THEN CAST(vwap - pv AS DOUBLE) / CAST(pv AS DOUBLE) END AS ret,
       (window_end_ms - prev_end_ms) // 1000 AS gap_s
FROM l WHERE prev_end_ms IS NOT NULL"""

PRICE_OUTLIERS = _window_rows(10, 1) + """
SELECT t."partition", t."offset", t.symbol, t.ts_ms, t.price, r.vwap,
       CAST(t.price - r.vwap AS DOUBLE) / CAST(r.vwap AS DOUBLE) AS deviation
FROM trades t JOIN rows r
  ON r.symbol = t.symbol AND r.window_end_ms = (t.ts_ms - ((t.ts_ms % 1000) + 1000) % 1000) + 1000
WHERE t.price IS NOT NULL AND r.vwap > 0 AND abs(t.price - r.vwap) > 0.05 * r.vwap"""


HEAVY_HITTER_SYMBOLS = "WITH " + PARSED_TRADES_CTE + """,
c AS (SELECT ts_ms - ((ts_ms % 60000) + 60000) % 60000 AS minute_ms, symbol, count(*) AS est_count
      FROM trades GROUP BY ALL),
n AS (SELECT *, sum(est_count) OVER (PARTITION BY minute_ms) AS total FROM c)
SELECT minute_ms, symbol, est_count FROM n WHERE est_count > 0.05 * total"""

DROPPED_TRADES = "WITH p AS (" + ARRIVAL_PHASES + """)
SELECT symbol, ts_ms - ((ts_ms % 60000) + 60000) % 60000 AS minute_ms, count(*) AS trades,
       sum(late)::BIGINT AS late_pairs, sum(dropped)::BIGINT AS dropped_pairs,
       count(*) FILTER (WHERE dropped = 10) AS fully_dropped
FROM p GROUP BY ALL HAVING sum(late) > 0 OR sum(dropped) > 0"""

TRADE_DEDUP = "WITH " + PARSED_TRADES_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, event_type, trade_id
                               ORDER BY ingest_ms, "partition", "offset") AS rn
  FROM trades WHERE trade_id > 0
)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
UNION ALL
SELECT * FROM trades WHERE trade_id <= 0"""

WINDOW_PARTIALS = "WITH " + PARSED_TRADES_CTE + _UNITS_CTE + """,
w AS (
  SELECT u.*, st AS start_s FROM units u, LATERAL (SELECT unnest(range(u.sec - 9, u.sec + 1)) AS st) x
)
SELECT "partition" AS slice, symbol, start_s * 1000 AS window_start_ms, (start_s + 10) * 1000 AS window_end_ms,
       CAST(COALESCE(sum(pu::HUGEINT * qu::HUGEINT), 0) AS DECIMAL(38,0))
         * CAST(0.0000000000000001 AS DECIMAL(16,16)) AS notional_sum,
       CAST(COALESCE(sum(qu::HUGEINT), 0) AS DECIMAL(38,0)) * CAST(0.00000001 AS DECIMAL(8,8)) AS qty_sum,
       count(*) AS trade_count, min(ts_ms) AS event_min_ms, max(ts_ms) AS event_max_ms,
       min(ingest_ms) AS ingest_min_ms, max(ingest_ms) AS ingest_max_ms,
       list_sort(list_distinct(list(sec))) AS secs
FROM w GROUP BY ALL"""


CANDLES = "WITH dedup AS (" + TRADE_DEDUP + """),
t AS (SELECT *, unnest([60, 300, 3600]) AS interval_s FROM dedup WHERE price IS NOT NULL AND quantity > 0),
placed AS (SELECT *, ts_ms - ts_ms % (interval_s * 1000) AS start_ms,
                  row_number() OVER (PARTITION BY interval_s, symbol, ts_ms - ts_ms % (interval_s * 1000)
                                     ORDER BY ts_ms, trade_id, ingest_ms, "partition", "offset") AS place FROM t)
SELECT interval_s, symbol, start_ms, arg_min(price, place) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, place) AS close, sum(quantity) AS volume, count(*) AS trades
FROM placed GROUP BY ALL"""

MISSED_TRADES = "WITH " + PARSED_TRADES_CTE + r""",
ids AS (SELECT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS instrument, trade_id, min(ts_ms) AS ms
        FROM trades WHERE trade_id > 0 GROUP BY ALL),
steps AS (SELECT *, lag(trade_id) OVER w AS before_id, lag(ms) OVER w AS before_ms FROM ids
          WHERE instrument <> '' WINDOW w AS (PARTITION BY instrument ORDER BY trade_id))
SELECT instrument, before_id + 1 AS first_missing, trade_id - 1 AS last_missing, trade_id - before_id - 1 AS missing,
       before_ms, ms AS after_ms FROM steps WHERE trade_id - before_id > 1"""

VWAP_CROSSOVERS = "WITH horizons AS (" + MULTI_HORIZON_VWAP + """),
compared AS (SELECT symbol, window_end_ms, f.vwap AS fast_vwap, s.vwap AS slow_vwap,
                CASE WHEN f.vwap > s.vwap THEN 'up' ELSE 'down' END AS direction
         FROM horizons f JOIN horizons s USING (symbol, window_end_ms)
         WHERE f.horizon_s = 10 AND s.horizon_s = 60 AND f.vwap <> s.vwap),
turns AS (SELECT *, lag(direction) OVER (PARTITION BY symbol ORDER BY window_end_ms) AS before FROM compared)
SELECT symbol, window_end_ms, direction, fast_vwap, slow_vwap FROM turns WHERE direction <> before"""

REFERENCE_CORRELATION = "WITH " + PARSED_TRADES_CTE + _UNITS_CTE + """,
sums AS (SELECT symbol, ts_ms // 60000 AS minute, sum(pu::HUGEINT * qu::HUGEINT) AS n, sum(qu::HUGEINT) AS q
         FROM units WHERE price > 0 AND quantity > 0 GROUP BY ALL),
minutes AS (SELECT symbol, minute, """ + _vwap_from_units("n", "q") + """ AS v FROM sums),
returns AS (SELECT b.symbol, b.minute, ln(b.v::DOUBLE / a.v::DOUBLE) AS r FROM minutes a JOIN minutes b
            ON a.symbol = b.symbol AND b.minute = a.minute + 1),
pairs AS (SELECT x.symbol, y.symbol AS reference, x.r, y.r AS market FROM returns x JOIN returns y USING (minute)
          WHERE x.symbol <> y.symbol AND y.symbol IN (SELECT symbol FROM reference_symbols WHERE symbol IS NOT NULL))
SELECT symbol, reference, count(*) AS n,
       CASE WHEN min(r) < max(r) AND min(market) < max(market) THEN corr(r, market) END AS correlation
FROM pairs GROUP BY ALL HAVING count(*) >= 2"""

LATENESS_WHAT_IF = "WITH " + PARSED_TRADES_CTE + """,
marked AS (SELECT *, row_number() OVER w AS trade, max(ts_ms) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
           FROM trades WINDOW w AS (ORDER BY ingest_ms, "partition", "offset")),
pairs AS (SELECT trade, symbol, m, (ts_ms // 1000 + unnest(range(1, 11))) * 1000 AS window_end FROM marked),
judged AS (SELECT wait_s, trade, symbol, window_end, COALESCE(m >= window_end + 1000 * wait_s, false) AS dropped
           FROM pairs, (SELECT unnest([0, 1, 2, 3, 5, 10, 30, 60, 300, 600]) AS wait_s)),
by_trade AS (SELECT wait_s, trade, count(*) AS n, count(*) FILTER (WHERE dropped) AS d FROM judged GROUP BY ALL),
by_window AS (SELECT wait_s, symbol, window_end, bool_or(dropped) AS hit, bool_and(dropped) AS lost FROM judged GROUP BY ALL),
t AS (SELECT wait_s, sum(n) AS pairs, sum(d) AS dropped_pairs, count(*) FILTER (WHERE d > 0) AS trades_hit,
             count(*) FILTER (WHERE d = 10) AS trades_lost FROM by_trade GROUP BY ALL),
w AS (SELECT wait_s, count(*) FILTER (WHERE hit) AS windows_hit, count(*) FILTER (WHERE lost) AS windows_lost
      FROM by_window GROUP BY ALL)
SELECT * FROM t JOIN w USING (wait_s)"""

TRADE_ARCHIVE = "WITH dedup AS (" + TRADE_DEDUP + """)
SELECT *, CAST(timezone('Europe/Copenhagen', make_timestamptz(ts_ms * 1000)) AS DATE) AS trade_date FROM dedup"""

FRAME_FORMATS = "WITH " + DECODED_FRAMES + """,
entries AS (
  SELECT DISTINCT ON (f."partition", f."offset", j.key) f."partition", f."offset", f."timestamp", j.key AS json_key, j.value AS v,
         CASE json_type(j.value) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
              WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS value_type
  FROM frames_obj f, json_each(CASE WHEN f.is_obj THEN f.txt END) j
),
typed AS (
  SELECT f."partition", f."offset", e.v ->> '$' AS event_type
  FROM frames_obj f LEFT JOIN entries e ON e."partition" = f."partition" AND e."offset" = f."offset"
       AND e.json_key = 'e' AND e.value_type = 'string' WHERE f.is_obj
),
totals AS (SELECT event_type, count(*) AS n FROM typed GROUP BY ALL)
SELECT t.event_type, json_key, value_type, count(*) AS frames, count(*) / any_value(n) AS share,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM entries JOIN typed t USING ("partition", "offset") JOIN totals s ON s.event_type IS NOT DISTINCT FROM t.event_type
GROUP BY t.event_type, json_key, value_type"""

INDEX_LEVELS = "WITH " + PARSED_TRADES_CTE + r""",
seconds AS (
  SELECT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS instrument, floor(ts_ms / 1000)::BIGINT AS second,
         sum(price::DOUBLE * quantity::DOUBLE) / sum(quantity::DOUBLE) AS v
  FROM trades WHERE price > 0 AND quantity > 0 AND abs(ts_ms - ingest_ms) <= 86400000 GROUP BY ALL
),
legs AS (
  SELECT DISTINCT index_name, upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS instrument FROM reference_symbols
  WHERE symbol IS NOT NULL
),
traded AS (SELECT index_name, instrument, min(second) AS first FROM legs JOIN seconds USING (instrument) GROUP BY ALL),
bases AS (SELECT index_name, max(first) AS base, count(*) AS legs FROM traded GROUP BY ALL),
due AS (SELECT index_name, second, any_value(base) AS base, any_value(legs) AS legs, count(*) AS trading
        FROM traded JOIN seconds USING (instrument) JOIN bases USING (index_name) WHERE second >= base GROUP BY ALL),
held AS (SELECT d.index_name, t.instrument, d.second, d.base FROM due d JOIN traded t USING (index_name)),
valued AS (SELECT h.*, s.v FROM held h ASOF JOIN seconds s ON h.instrument = s.instrument AND h.second >= s.second),
started AS (SELECT h.*, s.v AS base_v FROM valued h ASOF JOIN seconds s ON h.instrument = s.instrument AND h.base >= s.second)
SELECT index_name, second, any_value(legs) AS legs, any_value(trading) AS trading, 100 * avg(v / base_v) AS level
FROM started JOIN due USING (index_name, second) GROUP BY ALL"""
