-- Shared definitions for the reference queries (DuckDB dialect), over the views
-- charger_register, ev_catalog and readiness_requests. Placeholders in double
-- braces are filled in by chargeready.operators.reference_sql.
WITH
raw_register AS (
  SELECT * FROM {{register}}
),
stations AS (
  SELECT workbook, sheet_row,
    CASE WHEN station_name IN ({{missing_tokens}}) THEN NULL ELSE station_name END AS station_name,
    CASE WHEN charger_type IN ({{missing_tokens}}) THEN NULL ELSE charger_type END AS charger_type,
    CASE WHEN address IN ({{missing_tokens}}) THEN NULL ELSE address END AS address,
    CASE WHEN operator IN ({{missing_tokens}}) THEN NULL ELSE operator END AS operator,
    latitude, longitude, received_at,
    station_name AS raw_station_name, charger_type AS raw_charger_type,
    address AS raw_address, operator AS raw_operator
  FROM raw_register
),
lowered AS (
  SELECT *, coalesce(lower(address), 'nan') AS a FROM stations
),
parsed AS (
  SELECT *,
    CAST(translate(nullif(regexp_extract(charger_type, '\p{Nd}+'), ''), '{{digits_from}}', '{{digits_to}}') AS DOUBLE) AS power_kw,
    lower(nullif(regexp_extract(charger_type, '[A-Za-z]+'), '')) AS charger_category,
    CASE {{keyword_cases}} END AS kw_city,
    nullif(regexp_extract(a, '{{prefix_pattern}}'), '') AS prefix_raw,
    CASE WHEN contains(a, ',') THEN regexp_replace(list_extract(string_split(a, ','), -2), '{{strip_pattern}}', '', 'g') END AS segment_raw
  FROM lowered
),
enriched AS (
  SELECT *,
    coalesce(kw_city, {{title:prefix_raw}}, {{title:segment_raw}}, 'Lainnya') AS city,
    CASE WHEN kw_city IS NOT NULL THEN 'keyword' WHEN prefix_raw IS NOT NULL THEN 'prefix'
         WHEN contains(a, ',') THEN 'segment' ELSE 'none' END AS rule,
    CASE charger_category {{weight_cases}} ELSE 1 END AS weight
  FROM parsed
),
aggregates AS (
  SELECT city,
    count(station_name) AS station_count,
    avg(power_kw) AS avg_power_kw,
    count(CASE WHEN charger_category = 'ultrafast' THEN 1 END) AS ultrafast_count,
    avg(weight) AS mean_weight,
    count(*) AS rows
  FROM enriched GROUP BY city
),
profile AS (
  SELECT city, station_count, avg_power_kw, ultrafast_count FROM aggregates WHERE station_count > 0
),
infra AS (
  SELECT a.*,
    round_even(((station_count - (SELECT min(station_count) FROM profile))
      / nullif((SELECT max(station_count) FROM profile) - (SELECT min(station_count) FROM profile), 0)) * 100 * 10, 0) / 10 AS infra_score,
    round_even(mean_weight / 8e0 * 100 * 10, 0) / 10 AS quality_score
  FROM aggregates a WHERE station_count > 0
),
scores AS (
  SELECT city, station_count, avg_power_kw, ultrafast_count, infra_score, quality_score,
    round_even((6e-1 * infra_score + 4e-1 * quality_score) * 10, 0) / 10 AS readiness_score
  FROM infra
),
catalog AS (
  SELECT model, CASE WHEN isnan(price) THEN NULL ELSE price END AS price, source FROM ev_catalog
),
requests AS (
  SELECT DISTINCT request_id, city, budget, requested_at, channel FROM readiness_requests
),
pairs AS (
  SELECT r.request_id, r.city, r.budget, c.model, c.price, c.source, s.readiness_score,
    CASE WHEN r.budget > 0 THEN CASE WHEN c.price <= r.budget THEN 100e0
      ELSE round_even(100 * exp(-2e0 * ((c.price - r.budget) / r.budget)) * 10, 0) / 10 END END AS budget_score
  FROM requests r JOIN scores s ON s.city = r.city CROSS JOIN catalog c
),
recs AS (
  SELECT request_id, city, budget, model, price, source, budget_score,
    round_even((5e-1 * readiness_score + 5e-1 * budget_score) * 10, 0) / 10 AS final_score
  FROM pairs
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY request_id
      ORDER BY final_score DESC NULLS LAST, price ASC NULLS LAST, model ASC, source ASC NULLS LAST) AS INTEGER) AS rank
  FROM recs
),
verdicts AS (
  SELECT r.request_id, r.city, r.budget, r.model, r.price, r.final_score, s.infra_score, s.readiness_score,
    CASE WHEN r.final_score >= 75 THEN 'Sangat Layak' WHEN r.final_score >= 50 THEN 'Layak dengan Catatan'
         ELSE 'Belum Layak' END AS verdict
  FROM ranked r JOIN scores s ON s.city = r.city WHERE r.rank = 1
)
