WITH mo_gender AS (SELECT v FROM (SELECT gender AS v, count(*) AS n FROM policyholders WHERE gender IS NOT NULL GROUP BY gender) ORDER BY n DESC, v ASC LIMIT 1),
mo_smoker AS (SELECT v FROM (SELECT smoker AS v, count(*) AS n FROM policyholders WHERE smoker IS NOT NULL GROUP BY smoker) ORDER BY n DESC, v ASC LIMIT 1),
mo_city AS (SELECT v FROM (SELECT city AS v, count(*) AS n FROM policyholders WHERE city IS NOT NULL GROUP BY city) ORDER BY n DESC, v ASC LIMIT 1),
mo_region AS (SELECT v FROM (SELECT region AS v, count(*) AS n FROM policyholders WHERE region IS NOT NULL GROUP BY region) ORDER BY n DESC, v ASC LIMIT 1)
SELECT row_no, COALESCE(gender, (SELECT v FROM mo_gender), 'unknown') AS gender, COALESCE(smoker, (SELECT v FROM mo_smoker), 'unknown') AS smoker, COALESCE(city, (SELECT v FROM mo_city), 'unknown') AS city, COALESCE(region, (SELECT v FROM mo_region), 'unknown') AS region FROM policyholders
