WITH valid AS (SELECT * FROM policies WHERE holder_ref IS NOT NULL AND policy_start <= policy_end),
first_years AS (SELECT holder_ref, year(min(policy_start)) AS cohort_year FROM valid GROUP BY ALL),
days AS (SELECT DISTINCT holder_ref, unnest(generate_series(policy_start::TIMESTAMP, policy_end::TIMESTAMP, INTERVAL 1 DAY))::DATE AS day FROM valid),
cover AS (SELECT cohort_year, year(day) AS year, count(*) AS covered_days, count(*) FILTER (month(day) = 12 AND day(day) = 31) AS n_insured
          FROM days JOIN first_years USING (holder_ref) GROUP BY ALL),
once AS (SELECT DISTINCT * EXCLUDE (claim_id) FROM claims),
paid AS (SELECT cohort_year, year(claim_date) AS year, sum(CASE WHEN isnan(settlement_amount) THEN 0 ELSE settlement_amount END) AS paid
         FROM once JOIN policies USING (policy_id) JOIN first_years USING (holder_ref) GROUP BY ALL),
grid AS (SELECT cohort_year, unnest(range(cohort_year, 2032)) AS year, n_holders
         FROM (SELECT cohort_year, count(*) AS n_holders FROM first_years GROUP BY ALL))
SELECT cohort_year::INT AS cohort_year, year::INT AS year, n_holders, coalesce(n_insured, 0) / n_holders AS retention,
       coalesce(covered_days, 0) AS covered_days, coalesce(paid, 0)::DOUBLE AS claims_paid, 365.25 * coalesce(paid, 0) / covered_days AS cost_per_cover_year
FROM grid LEFT JOIN cover USING (cohort_year, year) LEFT JOIN paid USING (cohort_year, year)
