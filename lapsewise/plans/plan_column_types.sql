SELECT column_name, n_rows, n_parsed, n_parsed / n_rows AS parse_share, n_parsed / n_rows > 0.8 AS is_numeric FROM (
SELECT 'age' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE regexp_full_match(regexp_replace(age, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS n_parsed FROM plan_sheet
UNION ALL
SELECT 'oi' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE regexp_full_match(regexp_replace(oi, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS n_parsed FROM plan_sheet
UNION ALL
SELECT 'monthly_premium' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE regexp_full_match(regexp_replace(monthly_premium, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS n_parsed FROM plan_sheet
UNION ALL
SELECT 'pre_existing_conditions' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE regexp_full_match(regexp_replace(pre_existing_conditions, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS n_parsed FROM plan_sheet
UNION ALL
SELECT 'policy_tier_encoded' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE regexp_full_match(regexp_replace(policy_tier_encoded, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS n_parsed FROM plan_sheet
UNION ALL
SELECT 'provider_type_encoded' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE regexp_full_match(regexp_replace(provider_type_encoded, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS n_parsed FROM plan_sheet
UNION ALL
SELECT 'recommended_policy' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE regexp_full_match(regexp_replace(recommended_policy, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS n_parsed FROM plan_sheet
UNION ALL
SELECT 'policy_tier' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE regexp_full_match(regexp_replace(policy_tier, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS n_parsed FROM plan_sheet
UNION ALL
SELECT 'provider_type' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE regexp_full_match(regexp_replace(provider_type, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS n_parsed FROM plan_sheet
UNION ALL
SELECT 'network_hospitals' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE regexp_full_match(regexp_replace(network_hospitals, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS n_parsed FROM plan_sheet
)
