SELECT 'policyholders' AS table_name, count(*) AS n_rows, 10 AS n_columns, ['row_no', 'holder_ref', 'age', 'gender', 'income_lpa', 'smoker', 'city', 'region', 'updated_at', 'loaded_at'] AS column_names FROM policyholders
UNION ALL
SELECT 'medical_profiles' AS table_name, count(*) AS n_rows, 12 AS n_columns, ['row_no', 'age', 'diabetes', 'bloodpressureproblems', 'anytransplants', 'anychronicdiseases', 'height', 'weight', 'knownallergies', 'historyofcancerinfamily', 'numberofmajorsurgeries', 'premiumprice'] AS column_names FROM medical_profiles
UNION ALL
SELECT 'plan_sheet' AS table_name, count(*) AS n_rows, 11 AS n_columns, ['row_no', 'age', 'oi', 'monthly_premium', 'pre_existing_conditions', 'policy_tier_encoded', 'provider_type_encoded', 'recommended_policy', 'policy_tier', 'provider_type', 'network_hospitals'] AS column_names FROM plan_sheet
UNION ALL
SELECT 'sheet_cells' AS table_name, count(*) AS n_rows, 7 AS n_columns, ['cell_id', 'workbook', 'sheet', 'row_r', 'cell_ref', 'cell_type', 'raw'] AS column_names FROM sheet_cells
UNION ALL
SELECT 'sheet_strings' AS table_name, count(*) AS n_rows, 4 AS n_columns, ['string_id', 'workbook', 'string_idx', 'text'] AS column_names FROM sheet_strings
