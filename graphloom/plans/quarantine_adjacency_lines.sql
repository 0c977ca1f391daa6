-- Adjacency lines that cannot be parsed, with the reason.
WITH parsed AS (
  SELECT value, string_split(value, ':') AS parts FROM adjacency_lines),
checked AS (
  SELECT value, parts[1] AS owner, parts[2] AS list,
         CASE WHEN len(parts) < 2 THEN 'no_colon' WHEN parts[2] = '' THEN 'empty_list' END AS reason
  FROM parsed)
SELECT value, reason FROM checked WHERE reason IS NOT NULL
