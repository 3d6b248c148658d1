SELECT row_no, row_number() OVER (ORDER BY row_no) - 1 AS position FROM policyholders
