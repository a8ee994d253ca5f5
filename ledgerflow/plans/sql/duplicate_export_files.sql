-- Export files that are line-for-line copies of a file with a smaller name.
WITH c AS (SELECT file, count(*) AS line_count FROM export_lines GROUP BY file),
pairs AS (SELECT a.file, b.file AS other, a.line_count FROM c a JOIN c b ON a.line_count = b.line_count AND b.file < a.file),
same AS (SELECT p.file, p.other, p.line_count FROM pairs p
         WHERE NOT EXISTS (SELECT 1 FROM export_lines x LEFT JOIN export_lines y
                           ON y.file = p.other AND y.line_no = x.line_no AND y.line = x.line
                           WHERE x.file = p.file AND y.file IS NULL))
SELECT file, min(other) AS original, any_value(line_count) AS line_count FROM same GROUP BY file
