SELECT as_of, 'spend_data_' || snapshot_date || '.json' AS file_name, spend_date, channel, spend
FROM (
    SELECT unnest([
        '2024-11-04 04:30:00', '2025-01-01 04:59:59', '2025-01-01 05:00:00',
        '2025-03-10 04:30:00', '2025-04-02 03:30:00'
    ])::TIMESTAMP AS as_of
)
JOIN spend_snapshots
    ON snapshot_date = timezone('America/New_York', timezone('UTC', as_of))::DATE - 1
