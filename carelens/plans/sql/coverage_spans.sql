-- Overlapping or touching spans merged per member; NULL end is open.
WITH s AS (
  SELECT DISTINCT mbi, eligible_from AS f, eligible_thru AS t FROM eligibility WHERE mbi IS NOT NULL
), o AS (
  SELECT *, max(coalesce(t, DATE '9999-12-31')) OVER (
    PARTITION BY mbi ORDER BY f, coalesce(t, DATE '9999-12-31') ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM s
), g AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR f > prev + 1 THEN 1 ELSE 0 END) OVER (
    PARTITION BY mbi ORDER BY f, coalesce(t, DATE '9999-12-31') ROWS UNBOUNDED PRECEDING) AS grp
  FROM o
)
SELECT mbi, min(f) AS coverage_from,
  CASE WHEN count(*) FILTER (WHERE t IS NULL) > 0 THEN NULL ELSE max(t) END AS coverage_thru
FROM g GROUP BY mbi, grp
