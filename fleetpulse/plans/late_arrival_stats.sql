WITH rows AS (
  SELECT date_trunc('hour', received_at) AS hour, epoch_us(received_at) // 1000 - attributes.lastupdate AS lag
  FROM vehicle_reports WHERE attributes.lastupdate IS NOT NULL)
SELECT hour, count(*) AS reports, count(*) FILTER (WHERE lag > 60000) AS late, count(*) FILTER (WHERE lag < 0) AS ahead,
       max(lag) AS max_lag_ms, avg(lag)::DOUBLE AS avg_lag_ms
FROM rows GROUP BY hour
