-- Status of each check at its latest run of each date, and the first date it failed.
WITH runs AS (SELECT dataset, check_name, CAST(run_at AS DATE) AS run_date, run_at,
                     coalesce(regexp_replace(lower(status), '^\s+|\s+$', '', 'g') = 'pass', false) AS ok
              FROM validation_log),
latest AS (SELECT r.dataset, r.check_name, r.run_date, bool_and(r.ok) AS ok
           FROM runs r WHERE r.run_at = (SELECT max(x.run_at) FROM runs x WHERE x.dataset = r.dataset
                                         AND x.check_name = r.check_name AND x.run_date = r.run_date)
           GROUP BY 1, 2, 3)
SELECT l.dataset, l.check_name, l.run_date, CASE WHEN ok THEN 'PASS' ELSE 'FAIL' END AS status, f.first_failing_date
FROM latest l LEFT JOIN (SELECT dataset, check_name, min(run_date) AS first_failing_date FROM latest WHERE NOT ok
                         GROUP BY 1, 2) f
  ON f.dataset = l.dataset AND f.check_name = l.check_name
