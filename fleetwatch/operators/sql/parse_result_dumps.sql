-- Saved text results turned back into rows, malformed lines set aside.
WITH d AS (
  SELECT dump_id, check_name,
         list_filter(string_split(replace(text, chr(13), ''), chr(10)),
           lambda l: NOT (regexp_full_match(l, '\s*') OR regexp_full_match(l, '[- ]*-[- ]*')
                     OR regexp_full_match(l, '\s*[0-9]+\s+rows?\s+selected\s*'))) AS kept
  FROM result_dumps WHERE text IS NOT NULL
), r AS (
  SELECT dump_id, check_name, regexp_extract_all(kept[1], '\S+') AS header,
         unnest(kept[2:]) AS line, generate_subscripts(kept[2:], 1) AS row_no
  FROM d WHERE len(kept) > 1
), m AS (
  SELECT *, CASE WHEN len(toks) = len(header) THEN toks
                 WHEN len(toks) > len(header) AND header[len(header)] IN ('reason', 'replica')
                   THEN list_concat(toks[1:len(header) - 1],
                                    [array_to_string(toks[len(header):], ' ')]) END AS merged
  FROM (SELECT *, regexp_extract_all(line, '\S+') AS toks FROM r) t
), c AS (
  SELECT *, list_transform(merged, lambda v, i: CASE WHEN header[i] IN ('num_files', 'backlog_gb')
                                                   THEN replace(v, ',', '') ELSE v END) AS cleaned
  FROM m
), k AS (
  SELECT *, merged IS NOT NULL AND len(list_filter(cleaned, lambda v, i:
              header[i] IN ('num_files', 'backlog_gb') AND NOT regexp_full_match(v, '[0-9]+'))) = 0 AS ok
  FROM c
)
SELECT dump_id, CAST(row_no AS INTEGER) AS row_no, check_name,
       CASE WHEN ok THEN cleaned END AS "values", CASE WHEN NOT ok THEN line END AS corrupt
FROM k
