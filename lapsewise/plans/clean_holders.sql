WITH k AS (SELECT min(row_no) AS row_no, holder_ref, age, gender, income_lpa, smoker, city, region, updated_at, loaded_at FROM policyholders GROUP BY holder_ref, age, gender, income_lpa, smoker, city, region, updated_at, loaded_at),
mo_gender AS (SELECT v FROM (SELECT gender AS v, count(*) AS n FROM k WHERE gender IS NOT NULL GROUP BY gender) ORDER BY n DESC, v ASC LIMIT 1),
mo_smoker AS (SELECT v FROM (SELECT smoker AS v, count(*) AS n FROM k WHERE smoker IS NOT NULL GROUP BY smoker) ORDER BY n DESC, v ASC LIMIT 1),
mo_city AS (SELECT v FROM (SELECT city AS v, count(*) AS n FROM k WHERE city IS NOT NULL GROUP BY city) ORDER BY n DESC, v ASC LIMIT 1),
mo_region AS (SELECT v FROM (SELECT region AS v, count(*) AS n FROM k WHERE region IS NOT NULL GROUP BY region) ORDER BY n DESC, v ASC LIMIT 1),
mo_updated_at AS (SELECT v FROM (SELECT updated_at AS v, count(*) AS n FROM k WHERE updated_at IS NOT NULL GROUP BY updated_at) ORDER BY n DESC, v ASC LIMIT 1),
a AS (SELECT avg(age) AS age, avg(income_lpa) AS income_lpa FROM k)
SELECT k.row_no, k.holder_ref, COALESCE(k.age, a.age) AS age, COALESCE(k.gender, (SELECT v FROM mo_gender), 'unknown') AS gender, COALESCE(k.income_lpa, a.income_lpa) AS income_lpa, COALESCE(k.smoker, (SELECT v FROM mo_smoker), 'unknown') AS smoker, COALESCE(k.city, (SELECT v FROM mo_city), 'unknown') AS city, COALESCE(k.region, (SELECT v FROM mo_region), 'unknown') AS region, COALESCE(k.updated_at, (SELECT v FROM mo_updated_at)) AS updated_at, k.loaded_at FROM k, a
