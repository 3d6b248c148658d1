WITH s AS (SELECT workbook, sheet, count(DISTINCT row_r) AS n_rows FROM sheet_cells GROUP BY workbook, sheet)
SELECT workbook, sheet, n_rows, count(*) OVER (PARTITION BY workbook) AS n_sheets FROM s
