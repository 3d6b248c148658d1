WITH h AS (SELECT *, row_number() OVER (ORDER BY row_no) - 1 AS position FROM policyholders),
m AS (SELECT *, row_number() OVER (ORDER BY row_no) - 1 AS _pos FROM medical_profiles),
p AS (SELECT *, row_number() OVER (ORDER BY row_no) - 1 AS _pos FROM plan_sheet),
al AS (SELECT h.*, m.row_no AS med_row_no, m.age AS med_age, m.diabetes AS med_diabetes, m.bloodpressureproblems AS med_bloodpressureproblems, m.anytransplants AS med_anytransplants, m.anychronicdiseases AS med_anychronicdiseases, m.height AS med_height, m.weight AS med_weight, m.knownallergies AS med_knownallergies, m.historyofcancerinfamily AS med_historyofcancerinfamily, m.numberofmajorsurgeries AS med_numberofmajorsurgeries, m.premiumprice AS med_premiumprice, p.row_no AS ds11_row_no, p.age AS ds11_age, p.oi AS ds11_oi, p.monthly_premium AS ds11_monthly_premium, p.pre_existing_conditions AS ds11_pre_existing_conditions, p.policy_tier_encoded AS ds11_policy_tier_encoded, p.provider_type_encoded AS ds11_provider_type_encoded, p.recommended_policy AS ds11_recommended_policy, p.policy_tier AS ds11_policy_tier, p.provider_type AS ds11_provider_type, p.network_hospitals AS ds11_network_hospitals FROM h JOIN m ON m._pos = h.position % (SELECT count(*) FROM medical_profiles) JOIN p ON p._pos = h.position % (SELECT count(*) FROM plan_sheet)),
rf AS (SELECT row_no, (CASE WHEN COALESCE(CASE WHEN isnan(income_lpa) THEN NULL ELSE income_lpa END, 0.0) * 100000.0 = 0 THEN 0.0 ELSE (COALESCE(CAST(med_premiumprice AS DOUBLE), 0.0) + COALESCE(CASE WHEN regexp_full_match(regexp_replace(ds11_monthly_premium, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(ds11_monthly_premium, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END, 0.0) * 12.0) / (COALESCE(CASE WHEN isnan(income_lpa) THEN NULL ELSE income_lpa END, 0.0) * 100000.0) END) AS premium, (CASE WHEN lower(regexp_replace(smoker, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IN ('true', 'yes') THEN 1.0 WHEN lower(regexp_replace(smoker, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IN ('false', 'no') THEN 0.0 ELSE COALESCE(CASE WHEN regexp_full_match(regexp_replace(lower(regexp_replace(smoker, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(lower(regexp_replace(smoker, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END, 0.0) END) AS smoker,
  COALESCE(CAST(med_diabetes AS DOUBLE), 0.0) AS diabetes, COALESCE(CAST(med_anychronicdiseases AS DOUBLE), 0.0) AS chronic_disease,
  (CASE WHEN lower(regexp_replace(ds11_pre_existing_conditions, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IN ('true', 'yes') THEN 1.0 WHEN lower(regexp_replace(ds11_pre_existing_conditions, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IN ('false', 'no') THEN 0.0 ELSE COALESCE(CASE WHEN regexp_full_match(regexp_replace(lower(regexp_replace(ds11_pre_existing_conditions, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(lower(regexp_replace(ds11_pre_existing_conditions, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END, 0.0) END) AS pre_existing_conditions FROM al),
st AS (SELECT min(premium) AS mn_premium, max(premium) AS mx_premium, min(smoker) AS mn_smoker, max(smoker) AS mx_smoker, min(diabetes) AS mn_diabetes, max(diabetes) AS mx_diabetes, min(chronic_disease) AS mn_chronic_disease, max(chronic_disease) AS mx_chronic_disease, min(pre_existing_conditions) AS mn_pre_existing_conditions, max(pre_existing_conditions) AS mx_pre_existing_conditions FROM rf),
sc AS (SELECT row_no, CASE WHEN mx_premium = mn_premium THEN 0.0 ELSE (premium - mn_premium) / (mx_premium - mn_premium) END AS premium_scaled, CASE WHEN mx_smoker = mn_smoker THEN 0.0 ELSE (smoker - mn_smoker) / (mx_smoker - mn_smoker) END AS smoker_scaled, CASE WHEN mx_diabetes = mn_diabetes THEN 0.0 ELSE (diabetes - mn_diabetes) / (mx_diabetes - mn_diabetes) END AS diabetes_scaled, CASE WHEN mx_chronic_disease = mn_chronic_disease THEN 0.0 ELSE (chronic_disease - mn_chronic_disease) / (mx_chronic_disease - mn_chronic_disease) END AS chronic_disease_scaled, CASE WHEN mx_pre_existing_conditions = mn_pre_existing_conditions THEN 0.0 ELSE (pre_existing_conditions - mn_pre_existing_conditions) / (mx_pre_existing_conditions - mn_pre_existing_conditions) END AS pre_existing_conditions_scaled FROM rf, st),
rs AS (SELECT *, premium_scaled * CAST(40.0 AS DOUBLE) + smoker_scaled * CAST(2.0 AS DOUBLE) + diabetes_scaled * CAST(1.2 AS DOUBLE) + chronic_disease_scaled * CAST(1.2 AS DOUBLE) + pre_existing_conditions_scaled * CAST(1.0 AS DOUBLE) AS risk_score FROM sc),
nz AS (SELECT row_no, (sqrt(-2.0 * ln(((CAST(('0x' || substr(md5('42:' || CAST(row_no AS VARCHAR)), 1, 8)) AS UBIGINT)::DOUBLE + 0.5) / 4294967296.0))) * cos(2.0 * pi() * ((CAST(('0x' || substr(md5('42:' || CAST(row_no AS VARCHAR)), 9, 8)) AS UBIGINT)::DOUBLE + 0.5) / 4294967296.0))) AS z FROM policyholders),
lb0 AS (SELECT rs.row_no, rs.risk_score + CAST(0.2 AS DOUBLE) * nz.z AS noisy_score FROM rs JOIN nz USING (row_no)),
med_s AS (SELECT quantile_cont(noisy_score, 0.5) AS median FROM lb0),
lb AS (SELECT row_no, noisy_score, median, CAST(CASE WHEN noisy_score > median THEN 1 ELSE 0 END AS INTEGER) AS churnlabel FROM lb0, med_s),
du AS (SELECT row_no, greatest(COALESCE(CASE WHEN isnan(age) THEN NULL ELSE age END, 0.0) - 0.75 * COALESCE(CASE WHEN regexp_full_match(regexp_replace(ds11_age, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(ds11_age, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END, 0.0), 1.0) AS policy_duration,
  COALESCE(CASE WHEN regexp_full_match(regexp_replace(ds11_oi, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(ds11_oi, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END, 0.0) AS oi, COALESCE(CASE WHEN regexp_full_match(regexp_replace(ds11_policy_tier_encoded, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(ds11_policy_tier_encoded, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END, 0.0) AS tier_code, COALESCE(CASE WHEN regexp_full_match(regexp_replace(ds11_provider_type_encoded, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(ds11_provider_type_encoded, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END, 0.0) AS provider_code,
  CAST(CASE WHEN COALESCE(contains(lower(ds11_recommended_policy), 'family'), false) OR COALESCE(contains(lower(ds11_policy_tier), 'family'), false) THEN 1 ELSE 0 END AS INTEGER) AS family_floater_flag
  FROM al),
bh AS (SELECT row_no, policy_duration, oi / policy_duration AS claim_frequency_ratio,
  CASE WHEN 1.0 + oi = 0 THEN NULL ELSE greatest(policy_duration / (1.0 + oi), 0.0) END AS no_claim_years, tier_code, provider_code, family_floater_flag FROM du),
bh2 AS (SELECT *, no_claim_years + (tier_code + 1.0) * CAST(0.6 AS DOUBLE) + (provider_code + 1.0) * CAST(0.4 AS DOUBLE) AS engagement_score FROM bh),
ct0 AS (SELECT row_no, (CASE WHEN lower(regexp_replace(city, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IS NULL OR lower(regexp_replace(city, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IN ('', 'nan') THEN 'unknown' ELSE lower(regexp_replace(city, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) END) AS city_norm FROM policyholders),
ct AS (SELECT row_no, city_norm, count(*) OVER (PARTITION BY city_norm) AS city_rows FROM ct0),
ctt AS (SELECT row_no, city_norm, city_rows, (CASE WHEN city_rows <= 2 THEN 'tier_3' WHEN city_rows <= 10 THEN 'tier_2' ELSE 'tier_1' END) AS city_tier FROM ct),
ft AS (SELECT bh2.row_no, claim_frequency_ratio, policy_duration, engagement_score, no_claim_years, family_floater_flag, city_tier, churnlabel
  FROM bh2 JOIN ctt USING (row_no) JOIN lb USING (row_no))
SELECT * FROM ft
