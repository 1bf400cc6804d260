-- Reference result of the verdict counts by city query.
SELECT city, count(*) AS requests,
  count(*) FILTER (WHERE verdict = 'Sangat Layak') AS sangat_layak,
  count(*) FILTER (WHERE verdict = 'Layak dengan Catatan') AS layak_dengan_catatan,
  count(*) FILTER (WHERE verdict = 'Belum Layak') AS belum_layak
FROM verdicts GROUP BY city
