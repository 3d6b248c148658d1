WITH ct0 AS (SELECT row_no, (CASE WHEN lower(regexp_replace(city, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IS NULL OR lower(regexp_replace(city, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IN ('', 'nan') THEN 'unknown' ELSE lower(regexp_replace(city, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) END) AS city_norm FROM policyholders),
ct AS (SELECT row_no, city_norm, count(*) OVER (PARTITION BY city_norm) AS city_rows FROM ct0),
ctt AS (SELECT row_no, city_norm, city_rows, (CASE WHEN city_rows <= 2 THEN 'tier_3' WHEN city_rows <= 10 THEN 'tier_2' ELSE 'tier_1' END) AS city_tier FROM ct)
SELECT * FROM ctt
