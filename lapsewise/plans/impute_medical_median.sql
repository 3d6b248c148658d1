WITH a AS (SELECT median(age) AS age, median(diabetes) AS diabetes, median(bloodpressureproblems) AS bloodpressureproblems, median(anytransplants) AS anytransplants, median(anychronicdiseases) AS anychronicdiseases, median(height) AS height, median(weight) AS weight, median(knownallergies) AS knownallergies, median(historyofcancerinfamily) AS historyofcancerinfamily, median(numberofmajorsurgeries) AS numberofmajorsurgeries, median(premiumprice) AS premiumprice FROM medical_profiles)
SELECT row_no, COALESCE(CAST(m.age AS DOUBLE), CAST(a.age AS DOUBLE), 0.0) AS age, COALESCE(CAST(m.diabetes AS DOUBLE), CAST(a.diabetes AS DOUBLE), 0.0) AS diabetes, COALESCE(CAST(m.bloodpressureproblems AS DOUBLE), CAST(a.bloodpressureproblems AS DOUBLE), 0.0) AS bloodpressureproblems, COALESCE(CAST(m.anytransplants AS DOUBLE), CAST(a.anytransplants AS DOUBLE), 0.0) AS anytransplants, COALESCE(CAST(m.anychronicdiseases AS DOUBLE), CAST(a.anychronicdiseases AS DOUBLE), 0.0) AS anychronicdiseases, COALESCE(CAST(m.height AS DOUBLE), CAST(a.height AS DOUBLE), 0.0) AS height, COALESCE(CAST(m.weight AS DOUBLE), CAST(a.weight AS DOUBLE), 0.0) AS weight, COALESCE(CAST(m.knownallergies AS DOUBLE), CAST(a.knownallergies AS DOUBLE), 0.0) AS knownallergies, COALESCE(CAST(m.historyofcancerinfamily AS DOUBLE), CAST(a.historyofcancerinfamily AS DOUBLE), 0.0) AS historyofcancerinfamily, COALESCE(CAST(m.numberofmajorsurgeries AS DOUBLE), CAST(a.numberofmajorsurgeries AS DOUBLE), 0.0) AS numberofmajorsurgeries, COALESCE(CAST(m.premiumprice AS DOUBLE), CAST(a.premiumprice AS DOUBLE), 0.0) AS premiumprice FROM medical_profiles m, a
