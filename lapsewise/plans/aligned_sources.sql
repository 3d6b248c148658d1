WITH h AS (SELECT *, row_number() OVER (ORDER BY row_no) - 1 AS position FROM policyholders),
m AS (SELECT *, row_number() OVER (ORDER BY row_no) - 1 AS _pos FROM medical_profiles),
p AS (SELECT *, row_number() OVER (ORDER BY row_no) - 1 AS _pos FROM plan_sheet),
al AS (SELECT h.*, m.row_no AS med_row_no, m.age AS med_age, m.diabetes AS med_diabetes, m.bloodpressureproblems AS med_bloodpressureproblems, m.anytransplants AS med_anytransplants, m.anychronicdiseases AS med_anychronicdiseases, m.height AS med_height, m.weight AS med_weight, m.knownallergies AS med_knownallergies, m.historyofcancerinfamily AS med_historyofcancerinfamily, m.numberofmajorsurgeries AS med_numberofmajorsurgeries, m.premiumprice AS med_premiumprice, p.row_no AS ds11_row_no, p.age AS ds11_age, p.oi AS ds11_oi, p.monthly_premium AS ds11_monthly_premium, p.pre_existing_conditions AS ds11_pre_existing_conditions, p.policy_tier_encoded AS ds11_policy_tier_encoded, p.provider_type_encoded AS ds11_provider_type_encoded, p.recommended_policy AS ds11_recommended_policy, p.policy_tier AS ds11_policy_tier, p.provider_type AS ds11_provider_type, p.network_hospitals AS ds11_network_hospitals FROM h JOIN m ON m._pos = h.position % (SELECT count(*) FROM medical_profiles) JOIN p ON p._pos = h.position % (SELECT count(*) FROM plan_sheet))
SELECT row_no, holder_ref, age, gender, income_lpa, smoker, city, region, updated_at, loaded_at, position, med_row_no, med_age, med_diabetes, med_bloodpressureproblems, med_anytransplants, med_anychronicdiseases, med_height, med_weight, med_knownallergies, med_historyofcancerinfamily, med_numberofmajorsurgeries, med_premiumprice, ds11_row_no, ds11_age, ds11_oi, ds11_monthly_premium, ds11_pre_existing_conditions, ds11_policy_tier_encoded, ds11_provider_type_encoded, ds11_recommended_policy, ds11_policy_tier, ds11_provider_type, ds11_network_hospitals FROM al
