WITH rc0 AS (SELECT *, CASE WHEN cell_ref IS NULL THEN NULL ELSE greatest(list_reduce(list_transform(string_split(regexp_replace(upper(cell_ref), '[^A-Z]', '', 'g'), ''), lambda ch: CASE WHEN ch = '' THEN 0 ELSE ascii(ch) - 64 END), lambda acc, d: acc * 26 + d, 0) - 1, 0) END AS direct, row_number() OVER (PARTITION BY workbook, sheet, row_r ORDER BY cell_id) - 1 AS pos
  FROM sheet_cells),
rc1 AS (SELECT *, last_value(CASE WHEN direct IS NOT NULL THEN pos END IGNORE NULLS) OVER w AS apos,
  last_value(direct IGNORE NULLS) OVER w AS aidx FROM rc0
  WINDOW w AS (PARTITION BY workbook, sheet, row_r ORDER BY cell_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
rc AS (SELECT rc1.cell_id, rc1.workbook, rc1.sheet, rc1.row_r - 1 AS row_idx, CAST(COALESCE(direct, aidx + (pos - apos), pos) AS BIGINT) AS col_idx,
  rc1.cell_type, rc1.raw, CASE WHEN rc1.cell_type = 's' THEN COALESCE(s.text, '') ELSE rc1.raw END AS value
  FROM rc1 LEFT JOIN sheet_strings s ON rc1.cell_type = 's' AND s.workbook = rc1.workbook AND s.string_idx = CASE WHEN regexp_full_match(regexp_replace(rc1.raw, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[0-9]{1,18}') THEN CAST(regexp_replace(rc1.raw, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) END WHERE rc1.raw IS NOT NULL),
hd AS (SELECT cell_id, workbook, sheet, col_idx, value, regexp_replace(lower(regexp_replace(value, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}-\x{2029}\x{202f}\x{205f}\x{3000}]+', '_', 'g') AS loose FROM rc WHERE row_idx = 0),
hd2 AS (SELECT *, regexp_replace(loose, '[^a-z0-9_]', '', 'g') AS strict FROM hd)
SELECT cell_id, workbook, sheet, col_idx, value, loose, strict, count(*) OVER (PARTITION BY workbook, sheet, strict) > 1 AS collides FROM hd2
