SELECT delay_days, count(*) AS rows, 100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM (
  SELECT CAST(floor((epoch_us(loaded_at) - epoch_us(coalesce(resolution_date, creation_date))) / 86400000000.0) AS INTEGER) AS delay_days
  FROM support_tickets
) d
GROUP BY delay_days
