-- The yearly control totals, built afresh from the changes captured by the run time and from all.
WITH early AS (FROM emission_changes WHERE captured_at < TIMESTAMPTZ '2025-04-14 06:00:00+00'),
     after_first AS MATERIALIZED (WITH emission_changes AS (FROM early) FROM ${changed_emissions}),
     after_second AS MATERIALIZED ${changed_emissions}
SELECT 1 AS run_no, * FROM (WITH emissions AS (FROM after_first) FROM ${yearly_control_totals})
UNION ALL
SELECT 2, * FROM (WITH emissions AS (FROM after_second) FROM ${yearly_control_totals})
