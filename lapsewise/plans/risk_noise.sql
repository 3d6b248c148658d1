WITH nz AS (SELECT row_no, (sqrt(-2.0 * ln(((CAST(('0x' || substr(md5('42:' || CAST(row_no AS VARCHAR)), 1, 8)) AS UBIGINT)::DOUBLE + 0.5) / 4294967296.0))) * cos(2.0 * pi() * ((CAST(('0x' || substr(md5('42:' || CAST(row_no AS VARCHAR)), 9, 8)) AS UBIGINT)::DOUBLE + 0.5) / 4294967296.0))) AS z FROM policyholders)
SELECT row_no, z, CAST(0.2 AS DOUBLE) * z AS noise FROM nz
