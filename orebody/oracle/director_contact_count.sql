SELECT count(*) AS contacts FROM (SELECT DISTINCT Contact FROM directors)
