-- Billing group and label of each stay discharged in a period.
-- Bound parameters: :start_day, :end_day (dates, inclusive).
SELECT DISTINCT code_visite, ghm_code, ghm_lib
FROM billing_groups
WHERE sortie BETWEEN :start_day AND :end_day
