-- Located current records within 1000 feet of each station.
SELECT s.district_text, s.name,
       (SELECT count(*) FROM current_crimes c
        WHERE c.x IS NOT NULL AND c.y IS NOT NULL
          AND sqrt((c.x - s.x) * (c.x - s.x) + (c.y - s.y) * (c.y - s.y)) <= 1000) AS crimes_within
FROM stations s
