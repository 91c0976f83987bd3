WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY path) AS size
    FROM (SELECT DISTINCT dt || '/' || hour || '/' || file_name AS path, value FROM archive_lines)
), covers AS (
    SELECT a.path, a.size, b.path AS other
    FROM contents a JOIN contents b USING (value)
    WHERE b.size > a.size OR b.path < a.path
    GROUP BY a.path, a.size, b.path
    HAVING count(*) = a.size
)
SELECT path AS file_path, size AS distinct_lines, min(other) AS covered_by FROM covers GROUP BY path, size
