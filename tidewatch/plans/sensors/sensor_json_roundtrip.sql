SELECT * EXCLUDE (metadata),
    list_transform(
        list_sort(map_entries(metadata)), lambda entry: concat_ws('=', entry.key, entry.value)
    ) AS metadata_pairs
FROM sensor_readings
