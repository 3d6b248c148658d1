SELECT table_name, column_name, n_null, n_rows, n_null / n_rows AS null_share FROM (
SELECT 'policyholders' AS table_name, 'row_no' AS column_name, count(*) FILTER (WHERE row_no IS NULL) AS n_null, count(*) AS n_rows FROM policyholders
UNION ALL
SELECT 'policyholders' AS table_name, 'holder_ref' AS column_name, count(*) FILTER (WHERE holder_ref IS NULL) AS n_null, count(*) AS n_rows FROM policyholders
UNION ALL
SELECT 'policyholders' AS table_name, 'age' AS column_name, count(*) FILTER (WHERE age IS NULL OR isnan(age)) AS n_null, count(*) AS n_rows FROM policyholders
UNION ALL
SELECT 'policyholders' AS table_name, 'gender' AS column_name, count(*) FILTER (WHERE gender IS NULL) AS n_null, count(*) AS n_rows FROM policyholders
UNION ALL
SELECT 'policyholders' AS table_name, 'income_lpa' AS column_name, count(*) FILTER (WHERE income_lpa IS NULL OR isnan(income_lpa)) AS n_null, count(*) AS n_rows FROM policyholders
UNION ALL
SELECT 'policyholders' AS table_name, 'smoker' AS column_name, count(*) FILTER (WHERE smoker IS NULL) AS n_null, count(*) AS n_rows FROM policyholders
UNION ALL
SELECT 'policyholders' AS table_name, 'city' AS column_name, count(*) FILTER (WHERE city IS NULL) AS n_null, count(*) AS n_rows FROM policyholders
UNION ALL
SELECT 'policyholders' AS table_name, 'region' AS column_name, count(*) FILTER (WHERE region IS NULL) AS n_null, count(*) AS n_rows FROM policyholders
UNION ALL
SELECT 'policyholders' AS table_name, 'updated_at' AS column_name, count(*) FILTER (WHERE updated_at IS NULL) AS n_null, count(*) AS n_rows FROM policyholders
UNION ALL
SELECT 'policyholders' AS table_name, 'loaded_at' AS column_name, count(*) FILTER (WHERE loaded_at IS NULL) AS n_null, count(*) AS n_rows FROM policyholders
UNION ALL
SELECT 'policyholders' AS table_name, '*' AS column_name, count(*) FILTER (WHERE row_no IS NULL) + count(*) FILTER (WHERE holder_ref IS NULL) + count(*) FILTER (WHERE age IS NULL OR isnan(age)) + count(*) FILTER (WHERE gender IS NULL) + count(*) FILTER (WHERE income_lpa IS NULL OR isnan(income_lpa)) + count(*) FILTER (WHERE smoker IS NULL) + count(*) FILTER (WHERE city IS NULL) + count(*) FILTER (WHERE region IS NULL) + count(*) FILTER (WHERE updated_at IS NULL) + count(*) FILTER (WHERE loaded_at IS NULL) AS n_null, count(*) AS n_rows FROM policyholders
UNION ALL
SELECT 'medical_profiles' AS table_name, 'row_no' AS column_name, count(*) FILTER (WHERE row_no IS NULL) AS n_null, count(*) AS n_rows FROM medical_profiles
UNION ALL
SELECT 'medical_profiles' AS table_name, 'age' AS column_name, count(*) FILTER (WHERE age IS NULL) AS n_null, count(*) AS n_rows FROM medical_profiles
UNION ALL
SELECT 'medical_profiles' AS table_name, 'diabetes' AS column_name, count(*) FILTER (WHERE diabetes IS NULL) AS n_null, count(*) AS n_rows FROM medical_profiles
UNION ALL
SELECT 'medical_profiles' AS table_name, 'bloodpressureproblems' AS column_name, count(*) FILTER (WHERE bloodpressureproblems IS NULL) AS n_null, count(*) AS n_rows FROM medical_profiles
UNION ALL
SELECT 'medical_profiles' AS table_name, 'anytransplants' AS column_name, count(*) FILTER (WHERE anytransplants IS NULL) AS n_null, count(*) AS n_rows FROM medical_profiles
UNION ALL
SELECT 'medical_profiles' AS table_name, 'anychronicdiseases' AS column_name, count(*) FILTER (WHERE anychronicdiseases IS NULL) AS n_null, count(*) AS n_rows FROM medical_profiles
UNION ALL
SELECT 'medical_profiles' AS table_name, 'height' AS column_name, count(*) FILTER (WHERE height IS NULL) AS n_null, count(*) AS n_rows FROM medical_profiles
UNION ALL
SELECT 'medical_profiles' AS table_name, 'weight' AS column_name, count(*) FILTER (WHERE weight IS NULL) AS n_null, count(*) AS n_rows FROM medical_profiles
UNION ALL
SELECT 'medical_profiles' AS table_name, 'knownallergies' AS column_name, count(*) FILTER (WHERE knownallergies IS NULL) AS n_null, count(*) AS n_rows FROM medical_profiles
UNION ALL
SELECT 'medical_profiles' AS table_name, 'historyofcancerinfamily' AS column_name, count(*) FILTER (WHERE historyofcancerinfamily IS NULL) AS n_null, count(*) AS n_rows FROM medical_profiles
UNION ALL
SELECT 'medical_profiles' AS table_name, 'numberofmajorsurgeries' AS column_name, count(*) FILTER (WHERE numberofmajorsurgeries IS NULL) AS n_null, count(*) AS n_rows FROM medical_profiles
UNION ALL
SELECT 'medical_profiles' AS table_name, 'premiumprice' AS column_name, count(*) FILTER (WHERE premiumprice IS NULL) AS n_null, count(*) AS n_rows FROM medical_profiles
UNION ALL
SELECT 'medical_profiles' AS table_name, '*' AS column_name, count(*) FILTER (WHERE row_no IS NULL) + count(*) FILTER (WHERE age IS NULL) + count(*) FILTER (WHERE diabetes IS NULL) + count(*) FILTER (WHERE bloodpressureproblems IS NULL) + count(*) FILTER (WHERE anytransplants IS NULL) + count(*) FILTER (WHERE anychronicdiseases IS NULL) + count(*) FILTER (WHERE height IS NULL) + count(*) FILTER (WHERE weight IS NULL) + count(*) FILTER (WHERE knownallergies IS NULL) + count(*) FILTER (WHERE historyofcancerinfamily IS NULL) + count(*) FILTER (WHERE numberofmajorsurgeries IS NULL) + count(*) FILTER (WHERE premiumprice IS NULL) AS n_null, count(*) AS n_rows FROM medical_profiles
UNION ALL
SELECT 'plan_sheet' AS table_name, 'row_no' AS column_name, count(*) FILTER (WHERE row_no IS NULL) AS n_null, count(*) AS n_rows FROM plan_sheet
UNION ALL
SELECT 'plan_sheet' AS table_name, 'age' AS column_name, count(*) FILTER (WHERE age IS NULL) AS n_null, count(*) AS n_rows FROM plan_sheet
UNION ALL
SELECT 'plan_sheet' AS table_name, 'oi' AS column_name, count(*) FILTER (WHERE oi IS NULL) AS n_null, count(*) AS n_rows FROM plan_sheet
UNION ALL
SELECT 'plan_sheet' AS table_name, 'monthly_premium' AS column_name, count(*) FILTER (WHERE monthly_premium IS NULL) AS n_null, count(*) AS n_rows FROM plan_sheet
UNION ALL
SELECT 'plan_sheet' AS table_name, 'pre_existing_conditions' AS column_name, count(*) FILTER (WHERE pre_existing_conditions IS NULL) AS n_null, count(*) AS n_rows FROM plan_sheet
UNION ALL
SELECT 'plan_sheet' AS table_name, 'policy_tier_encoded' AS column_name, count(*) FILTER (WHERE policy_tier_encoded IS NULL) AS n_null, count(*) AS n_rows FROM plan_sheet
UNION ALL
SELECT 'plan_sheet' AS table_name, 'provider_type_encoded' AS column_name, count(*) FILTER (WHERE provider_type_encoded IS NULL) AS n_null, count(*) AS n_rows FROM plan_sheet
UNION ALL
SELECT 'plan_sheet' AS table_name, 'recommended_policy' AS column_name, count(*) FILTER (WHERE recommended_policy IS NULL) AS n_null, count(*) AS n_rows FROM plan_sheet
UNION ALL
SELECT 'plan_sheet' AS table_name, 'policy_tier' AS column_name, count(*) FILTER (WHERE policy_tier IS NULL) AS n_null, count(*) AS n_rows FROM plan_sheet
UNION ALL
SELECT 'plan_sheet' AS table_name, 'provider_type' AS column_name, count(*) FILTER (WHERE provider_type IS NULL) AS n_null, count(*) AS n_rows FROM plan_sheet
UNION ALL
SELECT 'plan_sheet' AS table_name, 'network_hospitals' AS column_name, count(*) FILTER (WHERE network_hospitals IS NULL) AS n_null, count(*) AS n_rows FROM plan_sheet
UNION ALL
SELECT 'plan_sheet' AS table_name, '*' AS column_name, count(*) FILTER (WHERE row_no IS NULL) + count(*) FILTER (WHERE age IS NULL) + count(*) FILTER (WHERE oi IS NULL) + count(*) FILTER (WHERE monthly_premium IS NULL) + count(*) FILTER (WHERE pre_existing_conditions IS NULL) + count(*) FILTER (WHERE policy_tier_encoded IS NULL) + count(*) FILTER (WHERE provider_type_encoded IS NULL) + count(*) FILTER (WHERE recommended_policy IS NULL) + count(*) FILTER (WHERE policy_tier IS NULL) + count(*) FILTER (WHERE provider_type IS NULL) + count(*) FILTER (WHERE network_hospitals IS NULL) AS n_null, count(*) AS n_rows FROM plan_sheet
UNION ALL
SELECT 'sheet_cells' AS table_name, 'cell_id' AS column_name, count(*) FILTER (WHERE cell_id IS NULL) AS n_null, count(*) AS n_rows FROM sheet_cells
UNION ALL
SELECT 'sheet_cells' AS table_name, 'workbook' AS column_name, count(*) FILTER (WHERE workbook IS NULL) AS n_null, count(*) AS n_rows FROM sheet_cells
UNION ALL
SELECT 'sheet_cells' AS table_name, 'sheet' AS column_name, count(*) FILTER (WHERE sheet IS NULL) AS n_null, count(*) AS n_rows FROM sheet_cells
UNION ALL
SELECT 'sheet_cells' AS table_name, 'row_r' AS column_name, count(*) FILTER (WHERE row_r IS NULL) AS n_null, count(*) AS n_rows FROM sheet_cells
UNION ALL
SELECT 'sheet_cells' AS table_name, 'cell_ref' AS column_name, count(*) FILTER (WHERE cell_ref IS NULL) AS n_null, count(*) AS n_rows FROM sheet_cells
UNION ALL
SELECT 'sheet_cells' AS table_name, 'cell_type' AS column_name, count(*) FILTER (WHERE cell_type IS NULL) AS n_null, count(*) AS n_rows FROM sheet_cells
UNION ALL
SELECT 'sheet_cells' AS table_name, 'raw' AS column_name, count(*) FILTER (WHERE raw IS NULL) AS n_null, count(*) AS n_rows FROM sheet_cells
UNION ALL
SELECT 'sheet_cells' AS table_name, '*' AS column_name, count(*) FILTER (WHERE cell_id IS NULL) + count(*) FILTER (WHERE workbook IS NULL) + count(*) FILTER (WHERE sheet IS NULL) + count(*) FILTER (WHERE row_r IS NULL) + count(*) FILTER (WHERE cell_ref IS NULL) + count(*) FILTER (WHERE cell_type IS NULL) + count(*) FILTER (WHERE raw IS NULL) AS n_null, count(*) AS n_rows FROM sheet_cells
UNION ALL
SELECT 'sheet_strings' AS table_name, 'string_id' AS column_name, count(*) FILTER (WHERE string_id IS NULL) AS n_null, count(*) AS n_rows FROM sheet_strings
UNION ALL
SELECT 'sheet_strings' AS table_name, 'workbook' AS column_name, count(*) FILTER (WHERE workbook IS NULL) AS n_null, count(*) AS n_rows FROM sheet_strings
UNION ALL
SELECT 'sheet_strings' AS table_name, 'string_idx' AS column_name, count(*) FILTER (WHERE string_idx IS NULL) AS n_null, count(*) AS n_rows FROM sheet_strings
UNION ALL
SELECT 'sheet_strings' AS table_name, 'text' AS column_name, count(*) FILTER (WHERE text IS NULL) AS n_null, count(*) AS n_rows FROM sheet_strings
UNION ALL
SELECT 'sheet_strings' AS table_name, '*' AS column_name, count(*) FILTER (WHERE string_id IS NULL) + count(*) FILTER (WHERE workbook IS NULL) + count(*) FILTER (WHERE string_idx IS NULL) + count(*) FILTER (WHERE text IS NULL) AS n_null, count(*) AS n_rows FROM sheet_strings
)
