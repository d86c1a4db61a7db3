-- Saved backlog lines beside the latest observation that had been received when they were taken.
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
), saved AS (
  SELECT dump_id, CAST(row_no AS INTEGER) AS row_no, taken_at, cleaned[list_position(header, 'ip')] AS ip,
         cleaned[list_position(header, 'directory')] AS directory,
         CAST(cleaned[list_position(header, 'backlog_gb')] AS BIGINT) AS saved_gb
  FROM k JOIN result_dumps USING (dump_id)
  WHERE ok AND k.check_name = 'store_backlog' AND list_has_all(header, ['ip', 'directory', 'backlog_gb'])
), seen AS (
  SELECT v.*, s.observed_at, s.total_size // 1048576 AS observed_gb,
         row_number() OVER (PARTITION BY v.dump_id, v.row_no ORDER BY s.observed_at DESC NULLS LAST,
           s.received_at DESC NULLS LAST, s.total_size DESC NULLS LAST) AS rn
  FROM saved v LEFT JOIN store_dirs s
    ON s.ip = v.ip AND s.directory = v.directory AND s.received_at <= v.taken_at
)
SELECT dump_id, row_no, ip, directory, saved_gb, observed_at, observed_gb,
       CASE WHEN observed_at IS NULL THEN 'unseen' WHEN observed_gb = saved_gb THEN 'same'
            ELSE 'different' END AS outcome
FROM seen WHERE rn = 1
