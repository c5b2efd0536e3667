-- Loops of 2 or 3 distinct users within 72 hours, each hop 50-100% of the previous one.
WITH owners AS (
  SELECT lower(trim(regexp_replace(full_name, '[\s\pZ]+', ' ', 'g'))) AS nname, min(id) AS owner_id
  FROM users GROUP BY 1 HAVING count(*) = 1
), h AS (
  SELECT t.id, t.sender_id AS src, o.owner_id AS dst, t.created_at AS ts, CAST(round(t.source_amount * 100) AS BIGINT) AS c
  FROM transfers t JOIN recipients r ON r.id = t.recipient_id
  JOIN owners o ON o.nname = lower(trim(regexp_replace(r.name, '[\s\pZ]+', ' ', 'g')))
  WHERE t.sender_id <> o.owner_id
), two AS (
  SELECT h2.id, 2 AS n FROM h h1 JOIN h h2 ON h2.src = h1.dst AND h2.dst = h1.src
  WHERE h1.ts < h2.ts AND h2.ts <= h1.ts + INTERVAL 72 HOUR AND h2.c <= h1.c AND h2.c * 2 >= h1.c
), three AS (
  SELECT h3.id, 3 AS n FROM h h1 JOIN h h2 ON h2.src = h1.dst JOIN h h3 ON h3.src = h2.dst AND h3.dst = h1.src
  WHERE h1.src <> h2.dst AND h1.ts < h2.ts AND h2.ts < h3.ts AND h3.ts <= h1.ts + INTERVAL 72 HOUR
    AND h2.c <= h1.c AND h2.c * 2 >= h1.c AND h3.c <= h2.c AND h3.c * 2 >= h2.c
), loops AS (SELECT id, min(n) AS n FROM (SELECT * FROM two UNION ALL SELECT * FROM three) GROUP BY id)
SELECT t.id AS txn_id, CAST(l.n AS INTEGER) AS loop_users, l.n IS NOT NULL AS hit
FROM transfers t LEFT JOIN loops l ON l.id = t.id
