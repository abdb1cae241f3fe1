SELECT label,
       count(*) AS row_count,
       count(*) / sum(count(*)) OVER () AS share,
       sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
FROM feature_rows
GROUP BY label
