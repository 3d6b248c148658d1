SELECT row_no, holder_ref, age, gender, income_lpa, smoker, city, region, updated_at, loaded_at, n_copies FROM (SELECT min(row_no) AS row_no, holder_ref, age, gender, income_lpa, smoker, city, region, updated_at, loaded_at, count(*) AS n_copies FROM policyholders GROUP BY holder_ref, age, gender, income_lpa, smoker, city, region, updated_at, loaded_at)
