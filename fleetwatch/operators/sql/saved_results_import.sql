-- Every saved line as typed columns, or whole in "corrupt".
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
), t AS (
  SELECT k.*, taken_at, ok AND coalesce(TRY_CAST(cleaned[list_position(header, 'num_files')] AS BIGINT) IS NOT NULL
           OR NOT list_contains(header, 'num_files'), false)
         AND coalesce(TRY_CAST(cleaned[list_position(header, 'backlog_gb')] AS BIGINT) IS NOT NULL
           OR NOT list_contains(header, 'backlog_gb'), false) AS good
  FROM k JOIN result_dumps USING (dump_id)
)
SELECT dump_id, CAST(row_no AS INTEGER) AS row_no, check_name, taken_at,
       CASE WHEN good AND list_contains(header, 'ip') THEN cleaned[list_position(header, 'ip')] END AS ip,
       CASE WHEN good AND list_contains(header, 'directory') THEN cleaned[list_position(header, 'directory')] END AS directory,
       CASE WHEN good AND list_contains(header, 'action') THEN cleaned[list_position(header, 'action')] END AS action,
       CASE WHEN good AND list_contains(header, 'service') THEN cleaned[list_position(header, 'service')] END AS service,
       CASE WHEN good AND list_contains(header, 'label') THEN cleaned[list_position(header, 'label')] END AS label,
       CASE WHEN good AND list_contains(header, 'replica') THEN cleaned[list_position(header, 'replica')] END AS replica,
       CASE WHEN good AND list_contains(header, 'role') THEN cleaned[list_position(header, 'role')] END AS role,
       CASE WHEN good AND list_contains(header, 'status') THEN cleaned[list_position(header, 'status')] END AS status,
       CASE WHEN good AND list_contains(header, 'nwtag') THEN cleaned[list_position(header, 'nwtag')] END AS nwtag,
       CASE WHEN good AND list_contains(header, 'reason') THEN cleaned[list_position(header, 'reason')] END AS reason,
       CASE WHEN good AND list_contains(header, 'num_files') THEN TRY_CAST(cleaned[list_position(header, 'num_files')] AS BIGINT) END AS num_files,
       CASE WHEN good AND list_contains(header, 'backlog_gb') THEN TRY_CAST(cleaned[list_position(header, 'backlog_gb')] AS BIGINT) END AS backlog_gb,
       CASE WHEN NOT good THEN line END AS corrupt
FROM t
