WITH h AS (SELECT *, row_number() OVER (ORDER BY row_no) - 1 AS position FROM policyholders),
m AS (SELECT *, row_number() OVER (ORDER BY row_no) - 1 AS _pos FROM medical_profiles),
p AS (SELECT *, row_number() OVER (ORDER BY row_no) - 1 AS _pos FROM plan_sheet),
al AS (SELECT h.*, m.row_no AS med_row_no, m.age AS med_age, m.diabetes AS med_diabetes, m.bloodpressureproblems AS med_bloodpressureproblems, m.anytransplants AS med_anytransplants, m.anychronicdiseases AS med_anychronicdiseases, m.height AS med_height, m.weight AS med_weight, m.knownallergies AS med_knownallergies, m.historyofcancerinfamily AS med_historyofcancerinfamily, m.numberofmajorsurgeries AS med_numberofmajorsurgeries, m.premiumprice AS med_premiumprice, p.row_no AS ds11_row_no, p.age AS ds11_age, p.oi AS ds11_oi, p.monthly_premium AS ds11_monthly_premium, p.pre_existing_conditions AS ds11_pre_existing_conditions, p.policy_tier_encoded AS ds11_policy_tier_encoded, p.provider_type_encoded AS ds11_provider_type_encoded, p.recommended_policy AS ds11_recommended_policy, p.policy_tier AS ds11_policy_tier, p.provider_type AS ds11_provider_type, p.network_hospitals AS ds11_network_hospitals FROM h JOIN m ON m._pos = h.position % (SELECT count(*) FROM medical_profiles) JOIN p ON p._pos = h.position % (SELECT count(*) FROM plan_sheet)),
rf AS (SELECT row_no, (CASE WHEN COALESCE(CASE WHEN isnan(income_lpa) THEN NULL ELSE income_lpa END, 0.0) * 100000.0 = 0 THEN 0.0 ELSE (COALESCE(CAST(med_premiumprice AS DOUBLE), 0.0) + COALESCE(CASE WHEN regexp_full_match(regexp_replace(ds11_monthly_premium, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(ds11_monthly_premium, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END, 0.0) * 12.0) / (COALESCE(CASE WHEN isnan(income_lpa) THEN NULL ELSE income_lpa END, 0.0) * 100000.0) END) AS premium, (CASE WHEN lower(regexp_replace(smoker, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IN ('true', 'yes') THEN 1.0 WHEN lower(regexp_replace(smoker, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IN ('false', 'no') THEN 0.0 ELSE COALESCE(CASE WHEN regexp_full_match(regexp_replace(lower(regexp_replace(smoker, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(lower(regexp_replace(smoker, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END, 0.0) END) AS smoker,
  COALESCE(CAST(med_diabetes AS DOUBLE), 0.0) AS diabetes, COALESCE(CAST(med_anychronicdiseases AS DOUBLE), 0.0) AS chronic_disease,
  (CASE WHEN lower(regexp_replace(ds11_pre_existing_conditions, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IN ('true', 'yes') THEN 1.0 WHEN lower(regexp_replace(ds11_pre_existing_conditions, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IN ('false', 'no') THEN 0.0 ELSE COALESCE(CASE WHEN regexp_full_match(regexp_replace(lower(regexp_replace(ds11_pre_existing_conditions, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(lower(regexp_replace(ds11_pre_existing_conditions, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END, 0.0) END) AS pre_existing_conditions FROM al)
SELECT * FROM rf
