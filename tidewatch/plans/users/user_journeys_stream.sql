SELECT * FROM ${timely_journeys}
WHERE end_ms < (SELECT max(received_ms) FROM user_events) - 86400000 - 1800000
