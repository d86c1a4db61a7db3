-- Tokens read as grouped integers and as their digits.
WITH lines AS (
  SELECT dump_id, unnest(string_split(replace(text, chr(13), ''), chr(10))) AS line,
         generate_subscripts(string_split(replace(text, chr(13), ''), chr(10)), 1) AS line_no
  FROM result_dumps WHERE text IS NOT NULL
), tokens AS (
  SELECT dump_id, line_no, unnest(regexp_extract_all(line, '\S+')) AS token,
         generate_subscripts(regexp_extract_all(line, '\S+'), 1) AS tok_no
  FROM lines
)
SELECT dump_id, CAST(line_no AS INTEGER) AS line_no, CAST(tok_no AS INTEGER) AS tok_no, token,
       CASE WHEN regexp_full_match(replace(token, ',', ''), '-?[0-9]+')
            THEN TRY_CAST(replace(token, ',', '') AS BIGINT) END AS grouped,
       CASE WHEN length(regexp_replace(token, '[^0-9]', '', 'g')) > 0
            THEN TRY_CAST(regexp_replace(token, '[^0-9]', '', 'g') AS BIGINT) END AS digits
FROM tokens
