SELECT npi AS value, CASE WHEN regexp_full_match(npi, '[+-]?[0-9]+') THEN TRY_CAST(npi AS BIGINT) END AS id, count(*) AS rows FROM provider_records GROUP BY npi
