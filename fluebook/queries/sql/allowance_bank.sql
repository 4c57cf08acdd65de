-- Goes through the years one by one.
WITH RECURSIVE steps AS (
    SELECT installation_id, year, allocated_tonnes - surrendered_tonnes AS net_position,
           row_number() OVER (PARTITION BY installation_id ORDER BY year) AS step
    FROM allowances
), carried AS (
    SELECT *, net_position AS cumulative_net_tonnes, net_position AS balance FROM steps WHERE step = 1
    UNION ALL
    SELECT s.*, c.cumulative_net_tonnes + s.net_position, greatest(0, c.balance) + s.net_position
    FROM carried AS c
    JOIN steps AS s ON s.installation_id = c.installation_id AND s.step = c.step + 1
)
SELECT installation_id, year, net_position, cumulative_net_tonnes,
       greatest(0, balance) AS bank_tonnes, greatest(0, -balance) AS bought_tonnes
FROM carried
