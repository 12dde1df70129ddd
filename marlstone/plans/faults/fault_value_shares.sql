SELECT column_name, column_value, count(*) AS faults,
    count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share_of_present,
    count(*) / (SELECT count(*) FROM faults) AS share_of_all
FROM (SELECT * EXCLUDE (fault_no, msn, frame_from, cross_from, cross_to) FROM faults)
    UNPIVOT (column_value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name, column_value
