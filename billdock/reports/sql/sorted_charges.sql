-- All positive charges of each code in ascending order, from which its customary charges are drawn.
SELECT cpt_code, list(charges ORDER BY charges) AS charges
FROM bill_lines
WHERE charges > 0 AND cpt_code <> ''
GROUP BY ALL
