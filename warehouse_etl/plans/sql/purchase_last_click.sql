SELECT p.event_id, p.user_id, p.ts, p.value, max(c.event_id) AS click_id, max(c.ts) AS click_ts
FROM (SELECT *, row_number() OVER () AS n FROM events WHERE event_type = 'purchase') p
LEFT JOIN (
  SELECT user_id, ts, max(event_id) AS event_id, lead(ts) OVER (PARTITION BY user_id ORDER BY ts) AS next_ts
  FROM events WHERE event_type = 'click' AND user_id IS NOT NULL AND ts IS NOT NULL GROUP BY user_id, ts
) c ON c.user_id = p.user_id AND c.ts < p.ts AND (c.next_ts IS NULL OR c.next_ts >= p.ts)
GROUP BY p.n, p.event_id, p.user_id, p.ts, p.value
