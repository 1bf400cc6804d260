-- Reference result of the charger type catalog query.
SELECT charger_type, any_value(power_kw) AS power_kw, any_value(charger_category) AS charger_category,
  CAST(any_value(weight) AS INTEGER) AS weight, coalesce(any_value(charger_category) = 'ultrafast', false) AS ultrafast,
  count(*) AS rows
FROM enriched GROUP BY charger_type
