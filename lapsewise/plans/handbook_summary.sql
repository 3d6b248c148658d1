WITH v AS (SELECT CAST(regexp_replace(raw, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) AS value FROM sheet_cells WHERE regexp_full_match(regexp_replace(raw, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '-?[0-9]+([.][0-9]+)?'))
SELECT count(*) AS n_values, COALESCE(avg(value), 0.0) AS handbook_numeric_mean, COALESCE(stddev_pop(value), 0.0) AS handbook_numeric_std, COALESCE(quantile_cont(value, 0.9), 0.0) AS handbook_numeric_p90 FROM v
