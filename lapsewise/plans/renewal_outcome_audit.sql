WITH audited AS (
  SELECT policy_id, holder_ref, policy_end, regexp_replace(lower(renewal_status), '^[\s\x{a0}]+|[\s\x{a0}]+$', '', 'g') AS status FROM policies
  WHERE holder_ref IS NOT NULL AND policy_end <= DATE '2031-12-01'),
later AS (
  SELECT a.policy_id, a.holder_ref, a.policy_end, a.status, min(greatest(p.policy_start, a.policy_end + 1)) FILTER (p.policy_start IS NOT NULL) AS next_cover
  FROM audited a LEFT JOIN policies p ON p.holder_ref = a.holder_ref AND p.policy_start <= p.policy_end
    AND p.policy_start <= a.policy_end + 30 AND p.policy_end > a.policy_end
  WHERE a.status IN ('lapsed', 'renewed') GROUP BY ALL)
SELECT policy_id, holder_ref, policy_end, CASE status WHEN 'lapsed' THEN 'lapsed_but_insured' ELSE 'renewed_but_gone' END AS finding, next_cover
FROM later WHERE (status = 'lapsed') = (next_cover IS NOT NULL)
