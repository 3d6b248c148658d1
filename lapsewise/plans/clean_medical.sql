WITH k AS (SELECT min(row_no) AS row_no, age, diabetes, bloodpressureproblems, anytransplants, anychronicdiseases, height, weight, knownallergies, historyofcancerinfamily, numberofmajorsurgeries, premiumprice FROM medical_profiles GROUP BY age, diabetes, bloodpressureproblems, anytransplants, anychronicdiseases, height, weight, knownallergies, historyofcancerinfamily, numberofmajorsurgeries, premiumprice),
a AS (SELECT avg(age) AS age, avg(diabetes) AS diabetes, avg(bloodpressureproblems) AS bloodpressureproblems, avg(anytransplants) AS anytransplants, avg(anychronicdiseases) AS anychronicdiseases, avg(height) AS height, avg(weight) AS weight, avg(knownallergies) AS knownallergies, avg(historyofcancerinfamily) AS historyofcancerinfamily, avg(numberofmajorsurgeries) AS numberofmajorsurgeries, avg(premiumprice) AS premiumprice FROM k)
SELECT k.row_no, COALESCE(CAST(k.age AS DOUBLE), a.age) AS age, COALESCE(CAST(k.diabetes AS DOUBLE), a.diabetes) AS diabetes, COALESCE(CAST(k.bloodpressureproblems AS DOUBLE), a.bloodpressureproblems) AS bloodpressureproblems, COALESCE(CAST(k.anytransplants AS DOUBLE), a.anytransplants) AS anytransplants, COALESCE(CAST(k.anychronicdiseases AS DOUBLE), a.anychronicdiseases) AS anychronicdiseases, COALESCE(CAST(k.height AS DOUBLE), a.height) AS height, COALESCE(CAST(k.weight AS DOUBLE), a.weight) AS weight, COALESCE(CAST(k.knownallergies AS DOUBLE), a.knownallergies) AS knownallergies, COALESCE(CAST(k.historyofcancerinfamily AS DOUBLE), a.historyofcancerinfamily) AS historyofcancerinfamily, COALESCE(CAST(k.numberofmajorsurgeries AS DOUBLE), a.numberofmajorsurgeries) AS numberofmajorsurgeries, COALESCE(CAST(k.premiumprice AS DOUBLE), a.premiumprice) AS premiumprice FROM k, a
