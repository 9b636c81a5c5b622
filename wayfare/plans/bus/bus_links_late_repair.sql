WITH offered AS (
    SELECT false AS is_late, * FROM valid_bus_events
    UNION ALL BY NAME
    SELECT true AS is_late, * FROM ingest_bus_events WHERE line_id IN ('10450', '10221')
), together AS (
    SELECT * REPLACE (row_number() OVER (ORDER BY is_late, offered.seq) AS seq),
           if(is_arrival, '进站', '出站') AS event_word, if(direction = 1, '上行', '下行') AS direction_word
    FROM offered
    QUALIFY NOT is_late OR 1 = row_number() OVER (
        PARTITION BY vehicle_id, line_id, stop_name, is_arrival, direction, ts ORDER BY is_late, offered.seq
    )
)
SELECT line_id, line_pos, * EXCLUDE (line_id, line_pos, link_id),
       link_id IN (SELECT seq FROM together WHERE is_late) AS late_arrival
FROM (WITH bus_events AS (FROM together) SELECT * FROM ({{bus_link_times}}))
