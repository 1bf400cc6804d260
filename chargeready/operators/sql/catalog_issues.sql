-- Reference result of the catalog issues query.
SELECT * FROM (
  SELECT model, CASE WHEN isnan(price) THEN NULL ELSE price END AS price, source, count(*) AS copies,
    (price IS NULL OR isnan(price)) AS price_missing,
    coalesce(price <= 0, false) AS price_nonpositive,
    regexp_matches(model, '^{{space}}|{{space}}\z') AS model_untrimmed
  FROM ev_catalog GROUP BY model, price, source, battery_kwh, range_km) g
WHERE copies > 1 OR price_missing OR price_nonpositive OR model_untrimmed
