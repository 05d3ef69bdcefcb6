WITH landed AS (SELECT release_month, COLUMNS(lambda c: c NOT IN ('record_id', 'release_month')) FROM provider_releases),
filled AS (SELECT release_month, coalesce(COLUMNS(* EXCLUDE (release_month)), '') FROM landed),
cells AS (UNPIVOT filled ON COLUMNS(* EXCLUDE (release_month)) INTO NAME column_name VALUE value),
releases AS (SELECT release_month, lag(release_month) OVER (ORDER BY release_month) AS previous, count(*) AS n FROM landed GROUP BY release_month),
shares AS (
  SELECT release_month, column_name, value, count(*) / any_value(n) AS share
  FROM cells JOIN releases USING (release_month)
  GROUP BY ALL
),
now AS (SELECT * FROM shares JOIN releases USING (release_month) WHERE previous IS NOT NULL),
past AS (SELECT r.release_month, s.column_name, s.value, s.share FROM shares s JOIN releases r ON r.previous = s.release_month),
both_sides AS (
  SELECT release_month, column_name, value, coalesce(now.share, 0) AS share, coalesce(past.share, 0) AS past_share
  FROM now FULL JOIN past USING (release_month, column_name, value)
)
SELECT release_month, column_name,
  sum(abs(share - past_share)) / 2 AS distance,
  sum(CASE WHEN past_share = 0 THEN share ELSE 0 END) AS new_share,
  sum(CASE WHEN share = 0 THEN past_share ELSE 0 END) AS gone_share,
  sum(CASE WHEN value = '' THEN share ELSE 0 END) AS empty_share,
  sum(CASE WHEN value = '' THEN past_share ELSE 0 END) AS previous_empty_share
FROM both_sides
GROUP BY release_month, column_name
