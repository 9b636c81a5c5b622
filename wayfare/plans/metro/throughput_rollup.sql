WITH units AS (
    SELECT *, unnest(['station', 'line', 'network']) AS unit_kind,
           unnest([station_id, station_id[1:2], 'all']) AS unit_id
    FROM station_throughput
), periods AS (
    SELECT *, unnest([strftime(bucket_ts, '%Y-%m-%d'), 'all']) AS travel_period,
           sum(total) OVER (PARTITION BY unit_kind, unit_id, bucket_ts) AS bucket_total
    FROM units
), totals AS (
    SELECT unit_kind, unit_id, travel_period, sum(entries)::BIGINT AS entries, sum(exits)::BIGINT AS exits,
           max(bucket_total)::BIGINT AS peak_total
    FROM periods
    GROUP BY ALL
)
SELECT unit.*, (unit.entries + unit.exits) / (network.entries + network.exits) AS network_share
FROM totals unit JOIN totals network ON network.unit_kind = 'network' AND network.travel_period = unit.travel_period
