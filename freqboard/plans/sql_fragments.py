"""Shared pieces of the reference SQL (DuckDB dialect) that state what queries return.

The reference SQL is an independent statement of each query's result, used
by the tests to check the Spark plans. Tables are views under their own names.
"""

from __future__ import annotations

from freqboard.functions.buckets import piece_coefficients

# Numeric JSON types DuckDB reports for a number.
_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')"

# Every scanned live file with its decoded fields and reject reason.
DECODED_LOG_CTE = f"""
scanned AS (
  SELECT file_name, payload, landed_at FROM event_files
  WHERE folder = 'live' AND ends_with(file_name, '.json')
),
parsed_log AS (
  SELECT *, coalesce(json_valid(payload), false) AS parsed,
    CASE WHEN coalesce(json_valid(payload), false) THEN payload ELSE 'null' END AS jp
  FROM scanned
),
typed_log AS (
  SELECT *,
    CASE WHEN parsed THEN json_type(jp) END AS top_type,
    CASE WHEN json_type(jp) = 'OBJECT' THEN json_type(jp, '$.event_id') END AS eid_type,
    CASE WHEN json_type(jp) = 'OBJECT' THEN json_type(jp, '$.message_id') END AS mid_type,
    CASE WHEN json_type(jp) = 'OBJECT' THEN json_type(jp, '$.event_type') END AS etype_type,
    CASE WHEN json_type(jp) = 'OBJECT' THEN json_type(jp, '$.timestamp') END AS ts_type
  FROM parsed_log
),
decoded AS (
  SELECT file_name, payload, landed_at, parsed,
    CASE WHEN eid_type = 'VARCHAR' THEN json_extract_string(jp, '$.event_id')
         WHEN eid_type IN {_NUMBER_TYPES} THEN CAST(json_extract(jp, '$.event_id') AS VARCHAR) END AS item,
    CASE WHEN mid_type = 'VARCHAR' THEN json_extract_string(jp, '$.message_id') END AS message_id,
    CASE WHEN etype_type = 'VARCHAR' THEN json_extract_string(jp, '$.event_type') END AS event_type,
    CASE WHEN ts_type IN ('BIGINT', 'UBIGINT')
          AND TRY_CAST(json_extract_string(jp, '$.timestamp') AS HUGEINT) BETWEEN 0 AND 4102444799
         THEN CAST(TRY_CAST(json_extract_string(jp, '$.timestamp') AS HUGEINT) AS BIGINT) END AS event_ts_seconds,
    CASE WHEN NOT parsed THEN 'unparsable'
         WHEN top_type <> 'OBJECT' THEN 'not_object'
         WHEN eid_type IS NULL OR eid_type = 'NULL' THEN 'no_item'
         WHEN eid_type NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN 'bad_item' END AS reason
  FROM typed_log
),
valid AS (
  SELECT file_name, landed_at, item, message_id, event_type, event_ts_seconds,
         to_timestamp(event_ts_seconds) AS event_ts
  FROM decoded WHERE reason IS NULL
)"""

# Ledger lines stripped as Python's str.strip does, blank ones dropped.
_SPACE = r"[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\p{Z}]"
LEDGER_ENTRIES_CTE = f"""
ledger_lines AS (
  SELECT consumer, line_no,
         regexp_replace(regexp_replace(line, '^{_SPACE}+', ''), '{_SPACE}+$', '') AS file_name
  FROM ingest_ledger
),
entries AS (
  SELECT DISTINCT consumer, file_name FROM ledger_lines WHERE length(file_name) > 0
)"""


def bucket_sql(item: str, row_idx: str, width: int) -> str:
    """DuckDB expression for bucket(item, row_idx, width), reduced in 32-bit pieces."""
    h = f"sha256(CAST({row_idx} AS VARCHAR) || {item})"
    terms = [
        f"((('0x' || substr({h}, {8 * j + 1}, 8))::BIGINT * {coef}) % {width})"
        for j, coef in enumerate(piece_coefficients(width))
    ]
    return f"CAST((({' + '.join(terms)}) % {width}) AS INTEGER)"


def item_buckets_cte(name: str, source: str, width: int = 1000, depth: int = 5, weight: str = "cnt") -> str:
    """CTE ``name`` with ``item, <weight>, row_idx, bucket`` for every row of ``source`` and sketch row."""
    return f"""
{name} AS (
  SELECT s.item, s.{weight}, r.row_idx, {bucket_sql('s.item', 'r.row_idx', width)} AS bucket
  FROM {source} s, (SELECT CAST(range AS INTEGER) AS row_idx FROM range({depth})) r
)"""


def board_sql(source: str, count: str = "cnt", k: int = 5) -> str:
    """``rank, item, cnt`` of the K best rows of ``source``."""
    return f"""
SELECT CAST(row_number() OVER (ORDER BY {count} DESC, item) AS INTEGER) AS rank, item, CAST({count} AS BIGINT) AS cnt
FROM {source} ORDER BY {count} DESC, item LIMIT {k}"""


def self_estimates_ctes(totals: str, width: int = 1000, depth: int = 5, weight: str = "cnt") -> str:
    """CTEs ``b`` (buckets), ``cells`` and ``est`` (item, <weight>, estimate) over per-item totals."""
    return item_buckets_cte("b", totals, width, depth, weight) + f""",
cells AS (SELECT row_idx, bucket, sum({weight}) AS cell FROM b GROUP BY row_idx, bucket),
est AS (
  SELECT b.item, any_value(b.{weight}) AS {weight}, CAST(min(c.cell) AS BIGINT) AS estimate
  FROM b JOIN cells c USING (row_idx, bucket) GROUP BY b.item
)"""
