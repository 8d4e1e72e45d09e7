SELECT segment, count(*) AS customers, count(*) / sum(count(*)) OVER () AS share
FROM $rfm_segments
GROUP BY segment
