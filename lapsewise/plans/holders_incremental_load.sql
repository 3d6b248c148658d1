SELECT holder_ref, row_no, age, gender, income_lpa, smoker, city, region, updated_at, loaded_at, n_versions FROM (SELECT *, row_number() OVER (PARTITION BY holder_ref ORDER BY loaded_at DESC, row_no DESC) AS rn, count(*) OVER (PARTITION BY holder_ref) AS n_versions FROM policyholders) WHERE rn = 1
