WITH ch AS (WITH k AS (SELECT min(row_no) AS row_no, holder_ref, age, gender, income_lpa, smoker, city, region, updated_at, loaded_at FROM policyholders GROUP BY holder_ref, age, gender, income_lpa, smoker, city, region, updated_at, loaded_at),
mo_gender AS (SELECT v FROM (SELECT gender AS v, count(*) AS n FROM k WHERE gender IS NOT NULL GROUP BY gender) ORDER BY n DESC, v ASC LIMIT 1),
mo_smoker AS (SELECT v FROM (SELECT smoker AS v, count(*) AS n FROM k WHERE smoker IS NOT NULL GROUP BY smoker) ORDER BY n DESC, v ASC LIMIT 1),
mo_city AS (SELECT v FROM (SELECT city AS v, count(*) AS n FROM k WHERE city IS NOT NULL GROUP BY city) ORDER BY n DESC, v ASC LIMIT 1),
mo_region AS (SELECT v FROM (SELECT region AS v, count(*) AS n FROM k WHERE region IS NOT NULL GROUP BY region) ORDER BY n DESC, v ASC LIMIT 1),
mo_updated_at AS (SELECT v FROM (SELECT updated_at AS v, count(*) AS n FROM k WHERE updated_at IS NOT NULL GROUP BY updated_at) ORDER BY n DESC, v ASC LIMIT 1),
a AS (SELECT avg(age) AS age, avg(income_lpa) AS income_lpa FROM k)
SELECT k.row_no, k.holder_ref, COALESCE(k.age, a.age) AS age, COALESCE(k.gender, (SELECT v FROM mo_gender), 'unknown') AS gender, COALESCE(k.income_lpa, a.income_lpa) AS income_lpa, COALESCE(k.smoker, (SELECT v FROM mo_smoker), 'unknown') AS smoker, COALESCE(k.city, (SELECT v FROM mo_city), 'unknown') AS city, COALESCE(k.region, (SELECT v FROM mo_region), 'unknown') AS region, COALESCE(k.updated_at, (SELECT v FROM mo_updated_at)) AS updated_at, k.loaded_at FROM k, a),
cm AS (WITH k AS (SELECT min(row_no) AS row_no, age, diabetes, bloodpressureproblems, anytransplants, anychronicdiseases, height, weight, knownallergies, historyofcancerinfamily, numberofmajorsurgeries, premiumprice FROM medical_profiles GROUP BY age, diabetes, bloodpressureproblems, anytransplants, anychronicdiseases, height, weight, knownallergies, historyofcancerinfamily, numberofmajorsurgeries, premiumprice),
a AS (SELECT avg(age) AS age, avg(diabetes) AS diabetes, avg(bloodpressureproblems) AS bloodpressureproblems, avg(anytransplants) AS anytransplants, avg(anychronicdiseases) AS anychronicdiseases, avg(height) AS height, avg(weight) AS weight, avg(knownallergies) AS knownallergies, avg(historyofcancerinfamily) AS historyofcancerinfamily, avg(numberofmajorsurgeries) AS numberofmajorsurgeries, avg(premiumprice) AS premiumprice FROM k)
SELECT k.row_no, COALESCE(CAST(k.age AS DOUBLE), a.age) AS age, COALESCE(CAST(k.diabetes AS DOUBLE), a.diabetes) AS diabetes, COALESCE(CAST(k.bloodpressureproblems AS DOUBLE), a.bloodpressureproblems) AS bloodpressureproblems, COALESCE(CAST(k.anytransplants AS DOUBLE), a.anytransplants) AS anytransplants, COALESCE(CAST(k.anychronicdiseases AS DOUBLE), a.anychronicdiseases) AS anychronicdiseases, COALESCE(CAST(k.height AS DOUBLE), a.height) AS height, COALESCE(CAST(k.weight AS DOUBLE), a.weight) AS weight, COALESCE(CAST(k.knownallergies AS DOUBLE), a.knownallergies) AS knownallergies, COALESCE(CAST(k.historyofcancerinfamily AS DOUBLE), a.historyofcancerinfamily) AS historyofcancerinfamily, COALESCE(CAST(k.numberofmajorsurgeries AS DOUBLE), a.numberofmajorsurgeries) AS numberofmajorsurgeries, COALESCE(CAST(k.premiumprice AS DOUBLE), a.premiumprice) AS premiumprice FROM k, a),
s AS (SELECT workbook, sheet, count(DISTINCT row_r) AS n FROM sheet_cells GROUP BY workbook, sheet)
SELECT 'policyholders' AS table_name, (SELECT count(*) FROM policyholders) AS rows_before, (SELECT count(*) FROM ch) AS rows_after,
  (SELECT count(*) FROM policyholders) - (SELECT count(*) FROM ch) AS duplicates_removed,
  (SELECT count(*) FILTER (WHERE holder_ref IS NULL) + count(*) FILTER (WHERE age IS NULL OR isnan(age)) + count(*) FILTER (WHERE gender IS NULL) + count(*) FILTER (WHERE income_lpa IS NULL OR isnan(income_lpa)) + count(*) FILTER (WHERE smoker IS NULL) + count(*) FILTER (WHERE city IS NULL) + count(*) FILTER (WHERE region IS NULL) + count(*) FILTER (WHERE updated_at IS NULL) + count(*) FILTER (WHERE loaded_at IS NULL) FROM policyholders) AS nulls_before, (SELECT count(*) FILTER (WHERE holder_ref IS NULL) + count(*) FILTER (WHERE age IS NULL OR isnan(age)) + count(*) FILTER (WHERE gender IS NULL) + count(*) FILTER (WHERE income_lpa IS NULL OR isnan(income_lpa)) + count(*) FILTER (WHERE smoker IS NULL) + count(*) FILTER (WHERE city IS NULL) + count(*) FILTER (WHERE region IS NULL) + count(*) FILTER (WHERE updated_at IS NULL) + count(*) FILTER (WHERE loaded_at IS NULL) FROM ch) AS nulls_after,
  CAST(NULL AS BIGINT) AS n_sheets
UNION ALL
SELECT 'medical_profiles', (SELECT count(*) FROM medical_profiles), (SELECT count(*) FROM cm),
  (SELECT count(*) FROM medical_profiles) - (SELECT count(*) FROM cm),
  (SELECT count(*) FILTER (WHERE age IS NULL) + count(*) FILTER (WHERE diabetes IS NULL) + count(*) FILTER (WHERE bloodpressureproblems IS NULL) + count(*) FILTER (WHERE anytransplants IS NULL) + count(*) FILTER (WHERE anychronicdiseases IS NULL) + count(*) FILTER (WHERE height IS NULL) + count(*) FILTER (WHERE weight IS NULL) + count(*) FILTER (WHERE knownallergies IS NULL) + count(*) FILTER (WHERE historyofcancerinfamily IS NULL) + count(*) FILTER (WHERE numberofmajorsurgeries IS NULL) + count(*) FILTER (WHERE premiumprice IS NULL) FROM medical_profiles), (SELECT count(*) FILTER (WHERE age IS NULL OR isnan(age)) + count(*) FILTER (WHERE diabetes IS NULL OR isnan(diabetes)) + count(*) FILTER (WHERE bloodpressureproblems IS NULL OR isnan(bloodpressureproblems)) + count(*) FILTER (WHERE anytransplants IS NULL OR isnan(anytransplants)) + count(*) FILTER (WHERE anychronicdiseases IS NULL OR isnan(anychronicdiseases)) + count(*) FILTER (WHERE height IS NULL OR isnan(height)) + count(*) FILTER (WHERE weight IS NULL OR isnan(weight)) + count(*) FILTER (WHERE knownallergies IS NULL OR isnan(knownallergies)) + count(*) FILTER (WHERE historyofcancerinfamily IS NULL OR isnan(historyofcancerinfamily)) + count(*) FILTER (WHERE numberofmajorsurgeries IS NULL OR isnan(numberofmajorsurgeries)) + count(*) FILTER (WHERE premiumprice IS NULL OR isnan(premiumprice)) FROM cm), NULL
UNION ALL
SELECT workbook, sum(n), sum(n), NULL, NULL, NULL, count(*) FROM s GROUP BY workbook
