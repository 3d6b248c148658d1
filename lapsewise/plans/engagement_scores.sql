WITH h AS (SELECT *, row_number() OVER (ORDER BY row_no) - 1 AS position FROM policyholders),
p AS (SELECT *, row_number() OVER (ORDER BY row_no) - 1 AS _pos FROM plan_sheet),
al AS (SELECT h.*, p.row_no AS ds11_row_no, p.age AS ds11_age, p.oi AS ds11_oi, p.monthly_premium AS ds11_monthly_premium, p.pre_existing_conditions AS ds11_pre_existing_conditions, p.policy_tier_encoded AS ds11_policy_tier_encoded, p.provider_type_encoded AS ds11_provider_type_encoded, p.recommended_policy AS ds11_recommended_policy, p.policy_tier AS ds11_policy_tier, p.provider_type AS ds11_provider_type, p.network_hospitals AS ds11_network_hospitals FROM h JOIN p ON p._pos = h.position % (SELECT count(*) FROM plan_sheet)),
du AS (SELECT row_no, greatest(COALESCE(CASE WHEN isnan(age) THEN NULL ELSE age END, 0.0) - 0.75 * COALESCE(CASE WHEN regexp_full_match(regexp_replace(ds11_age, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(ds11_age, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END, 0.0), 1.0) AS policy_duration,
  COALESCE(CASE WHEN regexp_full_match(regexp_replace(ds11_oi, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(ds11_oi, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END, 0.0) AS oi, COALESCE(CASE WHEN regexp_full_match(regexp_replace(ds11_policy_tier_encoded, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(ds11_policy_tier_encoded, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END, 0.0) AS tier_code, COALESCE(CASE WHEN regexp_full_match(regexp_replace(ds11_provider_type_encoded, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(ds11_provider_type_encoded, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END, 0.0) AS provider_code,
  CAST(CASE WHEN COALESCE(contains(lower(ds11_recommended_policy), 'family'), false) OR COALESCE(contains(lower(ds11_policy_tier), 'family'), false) THEN 1 ELSE 0 END AS INTEGER) AS family_floater_flag
  FROM al),
bh AS (SELECT row_no, policy_duration, oi / policy_duration AS claim_frequency_ratio,
  CASE WHEN 1.0 + oi = 0 THEN NULL ELSE greatest(policy_duration / (1.0 + oi), 0.0) END AS no_claim_years, tier_code, provider_code, family_floater_flag FROM du),
bh2 AS (SELECT *, no_claim_years + (tier_code + 1.0) * CAST(0.6 AS DOUBLE) + (provider_code + 1.0) * CAST(0.4 AS DOUBLE) AS engagement_score FROM bh)
SELECT row_no, engagement_score FROM bh2
