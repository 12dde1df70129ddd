SELECT column_name, label, count(*) AS reviews,
    count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share_of_present,
    count(*) / (SELECT count(*) FROM reviews) AS share_of_all
FROM (SELECT is_positive, human_tag FROM reviews) UNPIVOT (label FOR column_name IN (is_positive, human_tag))
GROUP BY column_name, label
