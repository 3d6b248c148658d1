SELECT m.source_name, m.format, m.table_name IS NOT NULL AS present,
  CASE m.table_name WHEN 'policyholders' THEN (SELECT count(*) FROM policyholders)
    WHEN 'medical_profiles' THEN (SELECT count(*) FROM medical_profiles)
    WHEN 'plan_sheet' THEN (SELECT count(*) FROM plan_sheet)
    WHEN 'sheet_cells' THEN (SELECT count(*) FROM (SELECT DISTINCT workbook, sheet, row_r FROM sheet_cells WHERE row_r IS NOT NULL)) END AS n_rows,
  CASE m.table_name WHEN 'policyholders' THEN 9 WHEN 'medical_profiles' THEN 11 WHEN 'plan_sheet' THEN 10 END AS n_columns,
  CASE WHEN m.format = 'xlsx' AND m.table_name = 'sheet_cells' THEN (SELECT count(*) FROM (SELECT DISTINCT workbook, sheet FROM sheet_cells))
    WHEN m.format = 'xlsx' AND m.table_name IS NOT NULL THEN 1 END AS n_sheets
FROM source_manifest m
