-- The complete metro taps that are not refunds.
SELECT *, replace(replace(station, ' ', ''), '号线', '') AS station_key
FROM card_taps
WHERE travel_mode = '地铁' AND card_id IS NOT NULL AND ts IS NOT NULL AND station IS NOT NULL AND fare >= 0
