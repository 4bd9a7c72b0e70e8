"""Reference SQL (DuckDB dialect) for request parsing, over tables registered under
their input names. Tests compare the Spark job with it on validity, parsed values and
whether an error is reported (the wording of error messages is free)."""

from __future__ import annotations

from gridpanel.constants import NUMERIC_FEATURES

# Unicode white space: ASCII blanks and controls, the separator categories and NEL.
_WS = r"[\s\x{000B}\x{0085}\pZ]"
_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

PARSE_SCENARIOS_SQL = f"""
WITH f AS (
  SELECT request_id, query,
         CASE WHEN contains(query, ',')
              THEN string_split(upper(regexp_replace(query, '{_WS}', '', 'g')), ',')
              ELSE string_split_regex(upper(regexp_replace(query, '^{_WS}+|{_WS}+$', '', 'g')), '{_WS}+')
         END AS parts
  FROM scenario_requests),
c AS (
  SELECT f.*, len(parts) AS n, parts[9] AS st,
         query IS NULL OR regexp_replace(query, '{_WS}', '', 'g') = '' AS empty,
         {" AND ".join(f"coalesce(regexp_full_match(parts[{i}], '{_NUMBER}'), false)" for i in range(1, 9))} AS numbers
  FROM f),
v AS (
  SELECT c.*, NOT empty AND n = 9 AND numbers AND st IN (SELECT shorthand FROM state_codes) AS ok
  FROM c)
SELECT request_id, coalesce(ok, false) AS valid,
       {", ".join(f"CASE WHEN ok THEN CAST(parts[{i}] AS DOUBLE) END AS {name}" for i, name in enumerate(NUMERIC_FEATURES, start=1))},
       CASE WHEN ok THEN st END AS state,
       CASE WHEN coalesce(ok, false) THEN NULL ELSE 'invalid' END AS error
FROM v
"""
