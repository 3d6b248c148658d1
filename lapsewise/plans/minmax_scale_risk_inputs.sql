SELECT 'policyholders' AS table_name, row_no, 'age' AS column_name, CASE WHEN max(x) OVER () = min(x) OVER () THEN 0.0 ELSE (x - min(x) OVER ()) / (max(x) OVER () - min(x) OVER ()) END AS scaled FROM (SELECT row_no, COALESCE(CASE WHEN isnan(age) THEN NULL ELSE age END, 0.0) AS x FROM policyholders)
UNION ALL
SELECT 'policyholders' AS table_name, row_no, 'income_lpa' AS column_name, CASE WHEN max(x) OVER () = min(x) OVER () THEN 0.0 ELSE (x - min(x) OVER ()) / (max(x) OVER () - min(x) OVER ()) END AS scaled FROM (SELECT row_no, COALESCE(CASE WHEN isnan(income_lpa) THEN NULL ELSE income_lpa END, 0.0) AS x FROM policyholders)
UNION ALL
SELECT 'medical_profiles' AS table_name, row_no, 'premiumprice' AS column_name, CASE WHEN max(x) OVER () = min(x) OVER () THEN 0.0 ELSE (x - min(x) OVER ()) / (max(x) OVER () - min(x) OVER ()) END AS scaled FROM (SELECT row_no, COALESCE(CAST(premiumprice AS DOUBLE), 0.0) AS x FROM medical_profiles)
UNION ALL
SELECT 'plan_sheet' AS table_name, row_no, 'monthly_premium' AS column_name, CASE WHEN max(x) OVER () = min(x) OVER () THEN 0.0 ELSE (x - min(x) OVER ()) / (max(x) OVER () - min(x) OVER ()) END AS scaled FROM (SELECT row_no, COALESCE(CASE WHEN regexp_full_match(regexp_replace(monthly_premium, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(monthly_premium, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END, 0.0) AS x FROM plan_sheet)
