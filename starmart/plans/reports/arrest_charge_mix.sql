-- Arrests and share per charge type and class.
SELECT charge_type, charge_class, count(*) AS arrests, count(*) / (SELECT count(*) FROM arrests) AS share
FROM arrests GROUP BY ALL
